"""Decile counts and balanced sampling from a corpus or directly from the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, row_number, when

from rowprose.functions.chat import DECILES
from rowprose.operators import records, sample, strata
from rowprose.operators.validate import Checks
from rowprose.plans import subset
from rowprose.plans.subset import SubsetSettings
from rowprose.queries.inputs import DECILE, KEY, REGENCY, chat_lines, households, region
from rowprose.sources.jsonl import export_lines
from rowprose.sources.tables import read_table
from rowprose.workspace import output_path

_SUBSET_SETTINGS = SubsetSettings()
_VALIDATED_SUBSET_SETTINGS = SubsetSettings(checks=Checks(token_limit=1024))


def build_balanced_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the corpus files to 100 shuffled records per decile, and return the written lines."""
    corpus_path = output_path(spark, "sampled-corpus")
    export_lines(read_table(spark, data_dir, "chat_lines"), corpus_path)
    subset_df = subset.sample_corpus(
        spark, corpus_path, output_path(spark, "subset"), _SUBSET_SETTINGS
    ).read()
    slot = (
        row_number()
        .over(Window.partitionBy("decile").orderBy("position"))
        .cast("bigint")
    )
    return subset_df.select("decile", slot.alias("slot"), "position", "record")


def build_validated_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a balanced subset of the records that pass validation and fit in 1,024 tokens."""
    path = output_path(spark, "validated-subset")
    result = subset.sample_lines(
        chat_lines(spark, data_dir), path, _VALIDATED_SUBSET_SETTINGS
    )
    n_eligible = strata.map_class_values("decile", result.available, "bigint").alias(
        "n_eligible"
    )
    return result.read().select("decile", "slot", "line_id", "record", n_eligible)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus in a reproducible random order, and return each record's position."""
    return subset.shuffle_corpus(
        read_table(spark, data_dir, "chat_lines"), output_path(spark, "shuffled-corpus")
    )


def filter_valid_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with a valid label, partitioned by decile, and return them."""
    return subset.split_by_label(
        chat_lines(spark, data_dir), output_path(spark, "corpus-by-decile")
    )


def strata_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per decile, grouping unlabelled lines as `blank` or `skipped`."""
    fallback_stratum = when(col("is_json").isNull(), "blank").otherwise("skipped")
    stratum = coalesce(col("decile").cast("string"), fallback_stratum).alias("stratum")
    return (
        _read_labelled_lines(spark, data_dir)
        .groupBy(stratum)
        .agg(count("*").alias("n_lines"))
    )


def strata_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each decile meets its sampling quota, including deciles with no records."""
    return strata.quota_report(
        _read_labelled_lines(spark, data_dir),
        "decile",
        DECILES.classes,
        _SUBSET_SETTINGS.quota,
    )


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the deciles in each file are equally represented."""
    return strata.balance_report(
        _read_labelled_lines(spark, data_dir), "file_name", "decile", DECILES.n_classes
    )


def first_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each decile, with its assistant text."""
    texts = records.with_role_texts(
        _read_labelled_lines(spark, data_dir), ["assistant"]
    )
    return strata.first_per_stratum(
        texts.select("decile", "line_id", "assistant_text"), "decile", "line_id"
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest exactly balanced sample of the register, so only sampled households need narration."""
    sampled_df = sample.largest_balanced_sample(
        _read_deciles(spark, data_dir), "decile", DECILES.classes, [KEY]
    )
    return sampled_df.select("decile", "slot", KEY)


def approx_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled households, flagged for downsampling each decile to roughly the size of the smallest."""
    return sample.downsample_to_smallest(
        _read_deciles(spark, data_dir), "decile", DECILES.classes, [KEY]
    )


def balanced_sample_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 households per regency and decile, and include the size of each stratum."""
    strata_columns = ["regency", "decile"]
    register = households(spark, data_dir).filter(
        col(DECILE).between(1, DECILES.n_classes)
    )
    eligible_df = register.select(
        KEY, region(REGENCY).alias("regency"), col(DECILE).alias("decile")
    )
    strata_sizes = eligible_df.groupBy(*strata_columns).agg(
        count("*").alias("n_available")
    )
    sampled_df = sample.sample_per_stratum(
        eligible_df, strata_columns, [KEY], _SUBSET_SETTINGS.quota
    )
    return sampled_df.join(strata_sizes, strata_columns).select(
        *strata_columns, "slot", KEY, "n_available"
    )


def _read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_label(records.parse_lines(chat_lines(spark, data_dir)))


def _read_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return households(spark, data_dir).selectExpr(KEY, f"{DECILE} AS decile")
