"""Load CSV deliveries into a persistent, anonymised table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowprose.functions.literals import quoted
from rowprose.operators.clean import clean_table
from rowprose.operators.csv_records import (
    kept_records,
    parse_csv_blocks,
    rejected_records,
)
from rowprose.operators.layout import cached
from rowprose.profiles import Profile
from rowprose.sources.keyed_table import KeyedTable

_RECORD_KEY = "file_id bigint, record_no bigint"


class SurveyStore:
    """The cleaned `records` table and the `quarantine` table for all loaded files. Raw identifiers are never written.

    Loads are idempotent: reloading a `file_id` replaces its rows in both tables, so a failed load is safe to retry.
    """

    def __init__(self, spark: SparkSession, base_dir: str, profile: Profile) -> None:
        self.profile = profile
        empty_df = spark.createDataFrame([], f"{_RECORD_KEY}, {profile.schema}")
        self._stored_types = dict(clean_table(empty_df, profile.policy).dtypes)
        records_schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self._stored_types.items()
        )
        quarantine_schema = (
            f"{_RECORD_KEY}, bad_columns string, bad_values map<string, string>"
        )
        self.records = KeyedTable(
            spark, f"{base_dir}/records", "file_id", records_schema
        )
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", "file_id", quarantine_schema
        )

    @property
    def stored_profile(self) -> Profile:
        """The profile for the stored rows. Hashing and masking are disabled because they were applied on load."""
        columns = {
            name: self._stored_types.get(name, dtype)
            for name, dtype in self.profile.columns.items()
        }
        return replace(
            self.profile,
            columns=columns,
            strict=(),
            policy=replace(self.profile.policy, hash=(), mask=()),
        )

    def load(self, blocks_df: DataFrame) -> None:
        """Parse and clean CSV blocks from `rowprose.sources.deliveries`, then upsert them by `file_id`."""
        profile = self.profile
        with cached(blocks_df):
            parsed_df = parse_csv_blocks(blocks_df, profile.columns, profile.strict)
            file_ids_df = blocks_df.filter("starts_file").select("file_id")
            self.records.upsert(
                clean_table(kept_records(parsed_df), profile.policy), keys=file_ids_df
            )
            self.quarantine.upsert(rejected_records(parsed_df), keys=file_ids_df)
