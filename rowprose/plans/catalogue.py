"""Build corpora for multiple stored profiles in a single job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from rowprose.functions.literals import quoted
from rowprose.operators.narrate import CONTENT_COLUMNS, chat_records, messages_column
from rowprose.profiles.stored import StoredProfile
from rowprose.session import setting
from rowprose.sources import jsonl

_SCHEMA = ", ".join(
    [
        "profile_name string",
        "row_id bigint",
        *(f"{name} string" for name in CONTENT_COLUMNS),
    ]
)


@dataclass(frozen=True)
class Source:
    """A source table for profiles, with its integer key column and an optional sentinel value for "no answer"."""

    table: DataFrame
    key: str
    no_answer: float | None = None


def build_catalogue(
    spark: SparkSession,
    profiles: Sequence[StoredProfile],
    sources: Mapping[str, Source],
    path: str,
) -> DataFrame:
    """Write each profile's corpus to its `profile_name=...` partition under `path`, overwriting existing output.

    Returns `profile_name`, `row_id` and the three content columns for every record. `row_id` is the source key before
    the policy is applied, and is not written. All profiles are validated before writing. No shuffle or sort is needed.
    """
    if unknown_tables := sorted(
        {profile.head.source_table for profile in profiles} - sources.keys()
    ):
        raise ValueError(
            f"profiles narrate tables that are not offered: {unknown_tables}"
        )
    records_df = spark.createDataFrame([], _SCHEMA).limit(0)
    for profile in profiles:
        records_df = records_df.unionByName(
            _build_records(profile, sources[profile.head.source_table])
        )
    lines_df = records_df.withColumn("record", to_json(struct(messages_column())))
    options = jsonl.corpus_options(
        spark, *(sources[profile.head.source_table].table for profile in profiles)
    )
    # Allow more concurrent writers than output partitions; otherwise each task sorts by the partition column first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", len(profiles) + 1):
        jsonl.write_records(lines_df, path, folders_by=["profile_name"], **options)
    return records_df


def _build_records(stored_profile: StoredProfile, source: Source) -> DataFrame:
    profile = stored_profile.for_table(dict(source.table.dtypes), source.no_answer)
    keyed_df = source.table.withColumn(
        "_row_id", col(quoted(source.key)).cast("bigint")
    )
    return chat_records(keyed_df, profile, ["_row_id"]).select(
        lit(stored_profile.name).alias("profile_name"),
        col("_row_id").alias("row_id"),
        *CONTENT_COLUMNS,
    )
