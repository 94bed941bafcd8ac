"""Queries for anonymising the households table and measuring residual PII exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowprose.functions.chat import DECILES
from rowprose.operators import anonymity, clean, exposure
from rowprose.operators.narrate import narrate
from rowprose.queries.inputs import (
    CARD,
    DECILE,
    DISTRICT,
    IDENTIFIERS,
    KEY,
    METER,
    NAME,
    REGENCY,
    households,
    read_parsed_records,
)
from rowprose.sources.tables import HOUSEHOLD, read_table, with_codebook

# Patterns for valid card and meter numbers, and the prefix of the score in a response.
_IDENTIFIER_PATTERNS = {CARD: "[0-9]{16}", METER: "[0-9]{8,}"}
_SCORE_MARKER = "Skor Evaluasi: "


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare households for sharing: drop location codes and addresses, anonymise identifiers, fill missing values."""
    return clean.clean_table(households(spark, data_dir), HOUSEHOLD.policy)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop location codes and addresses from the households table."""
    return clean.drop_columns(households(spark, data_dir), HOUSEHOLD.policy)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing household values with the policy's text fill value, or -1 in numeric columns."""
    return clean.fill_missing(households(spark, data_dir), HOUSEHOLD.policy)


def pii_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each household's family card number into a pseudonym."""
    return _anonymise_column(spark, data_dir, CARD)


def pii_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each household's meter number."""
    return _anonymise_column(spark, data_dir, METER)


def pii_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each household's name column."""
    return _anonymise_column(spark, data_dir, NAME)


def pii_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions, where distinct family card numbers map to the same pseudonym."""
    collisions_df = exposure.find_hash_collisions(
        households(spark, data_dir), CARD, KEY, HOUSEHOLD.policy
    )
    return collisions_df.toDF(
        "pseudonym", "n_cards", "n_households", "first_household_id"
    )


def pii_mask_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each meter number length, count the masked characters and the numbers still unique after masking."""
    exposure_df = exposure.mask_exposure(
        households(spark, data_dir), METER, HOUSEHOLD.policy
    )
    return exposure_df.withColumnRenamed("n_rows", "n_households")


def link_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group households into connected components by shared card or meter number.

    The component size shows how many households can be linked to a single leaked identifier.
    """
    return exposure.link_rows(households(spark, data_dir), KEY, _IDENTIFIER_PATTERNS)


def trace_leaked_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose card or meter number appears in the corpus."""
    return exposure.find_exposed_rows(
        read_parsed_records(spark, data_dir),
        households(spark, data_dir),
        KEY,
        IDENTIFIERS,
    )


def triage_region_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate region code in the corpus as a score, an actual region code or neither."""
    records_df = read_parsed_records(spark, data_dir)
    households_df = households(spark, data_dir)
    return exposure.triage_region_codes(
        records_df, households_df, [REGENCY, DISTRICT], _SCORE_MARKER
    )


def audit_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk that each row's narrative re-identifies a family or discloses its decile.

    Rows with the same demography paragraph (location, family size and subsidy) form an equivalence class. Rows with
    the same valid card number count as one family, and deciles outside 1 to 10 are ignored.
    """
    paragraphs = ["demography", "housing"]
    profile = with_codebook(HOUSEHOLD, read_table(spark, data_dir, "codebook"))
    households_df = households(spark, data_dir, heavy=True).select(
        KEY,
        anonymity.individual_id(CARD, _IDENTIFIER_PATTERNS[CARD], KEY).alias("_family"),
        DECILES.valid(col(DECILE)).alias("_decile"),
        *profile.columns_behind(paragraphs),
    )
    report_df = anonymity.anonymity_report(
        narrate(households_df, profile, paragraphs),
        KEY,
        "_family",
        *paragraphs,
        "_decile",
    )
    renamed_df = report_df.toDF(
        KEY,
        "n_families",
        "n_families_same_housing",
        "singled_out",
        "n_deciles",
        "decile_disclosed",
    )
    return renamed_df.withColumn("n_deciles", col("n_deciles").cast("int"))


def _anonymise_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return clean.anonymise(
        households(spark, data_dir).select(KEY, column), HOUSEHOLD.policy
    )
