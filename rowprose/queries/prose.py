"""Queries that render household text, from labels to full prompts and responses. Each returns one row per household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowprose.functions import text
from rowprose.operators.narrate import TEXT_COLUMNS, narrate
from rowprose.profiles.slots import Code, CountList, FlagList
from rowprose.queries.inputs import KEY, PLACES, households
from rowprose.sources.tables import HOUSEHOLD, read_table, with_codebook, with_labels

_UNKNOWN = "tidak diketahui"


def text_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim place names, replacing null or blank values with the "unknown" placeholder."""
    columns = (text.text_or_default(place, _UNKNOWN).alias(place) for place in PLACES)
    return households(spark, data_dir).select(KEY, *columns)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case place names, without filling null or blank values."""
    columns = (text.title_case(text.strip(place)).alias(place) for place in PLACES)
    return households(spark, data_dir, heavy=True).select(KEY, *columns)


def format_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format place names as they appear in the narrative."""
    slot_names = ("village_name", "district_name", "regency_name", "province_name")
    return _render_slots(spark, data_dir, **dict(zip(PLACES, slot_names, strict=True)))


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the eleven coded housing columns to their codebook labels."""
    slot_by_column = {
        slot.column: name
        for name, slot in HOUSEHOLD.slots.items()
        if isinstance(slot, Code)
    }
    return _render_slots(spark, data_dir, **slot_by_column)


def yes_flag_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the sentence listing the health subsidies a family receives."""
    return _render_slots(spark, data_dir, "subsidy_sentence")


def quantity_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format family size and floor area with their units."""
    return _render_slots(spark, data_dir, "family_size", "floor_area")


def conditional_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the lighting and cooking sentences, selecting each template by the survey answer."""
    return _render_slots(spark, data_dir, "lighting_sentence", "cooking_sentence")


def flag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the sentences listing movable and fixed assets."""
    return _render_slots(spark, data_dir, "movable_sentence", "fixed_sentence")


def count_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the sentence listing livestock counts."""
    return _render_slots(spark, data_dir, "livestock_sentence")


def flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movable and fixed assets each household owns."""
    return _render_slots(spark, data_dir, "n_movable", "n_fixed")


def format_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored score and decile for the response. Neither is recomputed or range-checked."""
    return _render_slots(spark, data_dir, "score_text", "decile_text")


def narrate_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the paragraph on location, family size and health subsidy."""
    return _render_slots(spark, data_dir, narrative="demography")


def narrate_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the paragraph on tenure, building, water, energy and sanitation."""
    return _render_slots(spark, data_dir, narrative="housing")


def narrate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the paragraph on assets and livestock."""
    return _render_slots(spark, data_dir, narrative="assets")


def reason_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependency burden band derived from family size, with its reasoning sentence."""
    return _render_slots(
        spark, data_dir, band="size_reason_band", sentence="size_reason"
    )


def reason_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subsidy flag that marks a family as vulnerable, with its reasoning sentence."""
    reasons_df = _render_slots(
        spark, data_dir, band="subsidy_reason_band", sentence="subsidy_reason"
    )
    return reasons_df.select(
        KEY, (col("band") == "subsidised").alias("subsidised"), "sentence"
    )


def reason_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset counts and the asset diversity band, with its reasoning sentence."""
    return _render_slots(
        spark,
        data_dir,
        "n_movable",
        "n_fixed",
        band="asset_reason_band",
        sentence="asset_reason",
    )


def compose_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the user prompt: the demography, housing and assets paragraphs under their headings."""
    return _render_slots(spark, data_dir, "user_content")


def compose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the assistant response: analysis, reasoning, score and decile."""
    return _render_slots(spark, data_dir, "assistant_content")


def textualize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the full prompt and response."""
    return _render_slots(spark, data_dir, *TEXT_COLUMNS)


def _render_slots(
    spark: SparkSession, data_dir: str, *slot_names: str, **aliased_slots: str
) -> DataFrame:
    """Render household profile slots with labels from `data_dir`, reading only the lookup tables they need."""
    output_slots = {**{name: name for name in slot_names}, **aliased_slots}
    required_slots = [
        HOUSEHOLD.slots[name]
        for name in HOUSEHOLD.slot_dependencies(output_slots.values())
    ]
    profile = HOUSEHOLD
    if any(isinstance(slot, Code) for slot in required_slots):
        profile = with_codebook(profile, read_table(spark, data_dir, "codebook"))
    if any(isinstance(slot, FlagList | CountList) for slot in required_slots):
        profile = with_labels(profile, read_table(spark, data_dir, "asset_labels"))
    columns = profile.columns_behind(output_slots.values())
    households_df = households(
        spark, data_dir, heavy=not set(columns).isdisjoint(PLACES)
    ).select(KEY, *columns)
    rendered_df = narrate(households_df, profile, list(output_slots.values()))
    return rendered_df.selectExpr(
        KEY, *(f"{slot} AS {alias}" for alias, slot in output_slots.items())
    )
