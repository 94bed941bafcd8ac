"""Incrementally refresh a table of chat text from newer interviews, rendering only the updated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when

from rowprose.operators.narrate import narrate
from rowprose.operators.updates import filter_newer_updates
from rowprose.profiles import Profile
from rowprose.sources.keyed_table import KeyedTable

_COLUMNS = (
    "update_id bigint, surveyed_at timestamp, status string, user_content string, assistant_content string, "
    "starting_digest string"
)


class ChatTable:
    """A table with one prompt and response per key, along with the update that produced them.

    `status` is `inserted`, `changed` or `unchanged` relative to the initial load, regardless of how many merges have
    run since. Updated rows retain a hash of their initial content for this comparison.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        profile: Profile,
        key: str = "household_id",
    ) -> None:
        self.profile = profile
        self.stored = KeyedTable(spark, path, key, f"{key} bigint, {_COLUMNS}")

    def start_from(self, df: DataFrame) -> None:
        """Run the initial load: render every row of `df` and overwrite the stored table."""
        defaults = {
            "update_id": None,
            "surveyed_at": None,
            "status": "unchanged",
            "starting_digest": None,
        }
        rendered_df = narrate(df, self.profile)
        self.stored.overwrite(
            rendered_df.withColumns(
                {name: lit(value) for name, value in defaults.items()}
            )
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the latest update for each key if it is newer than the stored row. This operation is idempotent."""
        baseline = col("starting_digest")
        initial_hash = when(col("update_id").isNull(), _content_hash()).otherwise(
            baseline
        )
        latest_df = filter_newer_updates(
            updates_df,
            self.stored.read(),
            self.stored.key,
            starting_digest=initial_hash,
        )
        status = (
            when(baseline.isNull(), "inserted")
            .when(baseline == _content_hash(), "unchanged")
            .otherwise("changed")
        )
        self.stored.upsert(
            narrate(latest_df, self.profile).withColumn("status", status)
        )

    def read(self) -> DataFrame:
        """Return the key, `update_id`, `surveyed_at`, `status`, `user_content` and `assistant_content` columns."""
        return self.stored.read().drop("starting_digest")


def _content_hash() -> Column:
    return concat(sha2("user_content", 256), sha2("assistant_content", 256))
