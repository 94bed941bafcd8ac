"""Data profiling and consistency reports for the household register, run before text generation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit

from rowprose.functions.chat import DECILES
from rowprose.functions.text import equals_ignore_case
from rowprose.operators import codes, consistency, missing
from rowprose.operators.consistency import Denial
from rowprose.operators.distinct import estimate_distinct_counts
from rowprose.operators.narrate import narrate
from rowprose.plans.build import write_missing_report
from rowprose.queries.inputs import (
    CARD,
    DECILE,
    KEY,
    METER,
    PROVINCE,
    REGENCY,
    SCORE,
    SUBSIDY_FLAGS,
    households,
    region,
)
from rowprose.sources.tables import HOUSEHOLD, read_table
from rowprose.workspace import materialize, output_path

_HOUSEHOLD_COLUMN_ALIASES = {
    "n_rows": "n_households",
    "n_regions": "n_regencies",
    "first_key": "first_household_id",
}


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fixed-width report of missing values per column, and return its lines."""
    columns = list(HOUSEHOLD.columns)
    profile = materialize(
        missing.missing_profile(households(spark, data_dir), columns), "missing-values"
    )
    write_missing_report(profile, columns, output_path(spark, "register-reports"))
    return missing.report_lines(profile, columns)


def missing_profile_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of households with missing values per regency and column."""
    register = households(spark, data_dir).withColumn("regency", region(REGENCY))
    profile = missing.missing_profile(register, list(HOUSEHOLD.columns), by=["regency"])
    return profile.withColumn(
        "missing_share", expr("n_missing / n_rows")
    ).withColumnsRenamed(_HOUSEHOLD_COLUMN_ALIASES)


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes missing from the codebook, which narration would silently render as unknown."""
    register = households(spark, data_dir)
    codebook = read_table(spark, data_dir, "codebook")
    unknown_codes = codes.find_unknown_codes(
        register, codebook, HOUSEHOLD.coded_columns, KEY, REGENCY
    )
    return unknown_codes.withColumnsRenamed(_HOUSEHOLD_COLUMN_ALIASES)


def code_shares_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each housing label per decile, including zero counts."""
    register = households(spark, data_dir).withColumnRenamed(DECILE, "decile")
    codebook = read_table(spark, data_dir, "codebook")
    shares = codes.code_shares(
        register, codebook, HOUSEHOLD.coded_columns, "decile", DECILES.classes
    )
    return shares.withColumnsRenamed(_HOUSEHOLD_COLUMN_ALIASES)


def reasoning_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the three reasoning bands by stated decile to show how often responses contradict their label."""
    bands = ["size_reason_band", "subsidy_reason_band", "asset_reason_band"]
    register = households(spark, data_dir).select(
        DECILE, *HOUSEHOLD.columns_behind(bands)
    )
    bands_df = narrate(register, HOUSEHOLD, bands).select(
        DECILES.valid_or_zero(col(DECILE)).alias("decile"),
        col("size_reason_band").alias("size_band"),
        (col("subsidy_reason_band") == "subsidised").alias("subsidised"),
        col("asset_reason_band").alias("asset_band"),
    )
    return consistency.combination_shares(
        bands_df, "decile", bands_df.columns[1:]
    ).withColumnsRenamed(_HOUSEHOLD_COLUMN_ALIASES)


def unknown_told_as_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the generated text says a family lacks something without an explicit "no" in the data."""
    slots = ["lighting_sentence_band", "subsidy_reason_band", "n_movable", "n_fixed"]
    livestock_columns = HOUSEHOLD.group("livestock")
    topics = {
        "electricity": Denial(
            expr("lighting_sentence_band = 'none'"), expr("sumber_penerangan_utama = 4")
        ),
        "subsidy": Denial(
            expr("subsidy_reason_band = 'none'"),
            reduce(
                lambda acc, flag: acc & equals_ignore_case(flag, "TIDAK"),
                SUBSIDY_FLAGS,
                lit(True),
            ),
        ),
        "movable_assets": Denial(
            expr("n_movable = 0"), _all_equal(HOUSEHOLD.group("movable_assets"), 2)
        ),
        "fixed_assets": Denial(
            expr("n_fixed = 0"), _all_equal(HOUSEHOLD.group("fixed_assets"), 2)
        ),
        "livestock": Denial(
            greatest(*livestock_columns, lit(0)) == 0, _all_equal(livestock_columns, 0)
        ),
    }
    return consistency.unfounded_denials(
        narrate(households(spark, data_dir), HOUSEHOLD, slots), topics
    )


def score_decile_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decile's score range and median, and count scores beyond an adjacent decile's median."""
    targets = households(spark, data_dir).selectExpr(f"{DECILE} AS decile", SCORE)
    return consistency.score_overlap(
        targets, "decile", SCORE, DECILES.classes
    ).withColumnsRenamed(_HOUSEHOLD_COLUMN_ALIASES)


def approx_score_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate decile cutpoints of the score, with the share of households in each stated decile."""
    return consistency.score_cutpoints(
        households(spark, data_dir), DECILE, SCORE, DECILES.n_classes
    )


def approx_distinct_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of card and meter numbers, per province and overall."""
    register = households(spark, data_dir).withColumn("province", region(PROVINCE))
    estimates = estimate_distinct_counts(
        register, "province", {"approx_cards": CARD, "approx_meters": METER}
    )
    return estimates.selectExpr(
        "if(is_total, 'all', 'province') AS scope",
        "if(is_total, 'all', province) AS province",
        "n_rows AS n_households",
        "approx_cards",
        "approx_meters",
    )


def _all_equal(columns: Iterable[str], code: int) -> Column:
    return expr(" AND ".join(f"{name} = {code:d}" for name in columns))
