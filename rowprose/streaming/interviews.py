"""Streaming jobs over interviews with `update_id`, `surveyed_at`, `received_at`, a key and the survey columns.

Interviews and their duplicates can arrive arbitrarily late. No job uses a watermark, because late data must not be
dropped. State therefore grows with the number of keys, and the RocksDB state store keeps it off-heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    unix_seconds,
    when,
)

from rowprose.functions.chat import DECILES, LabelScheme
from rowprose.operators import missing, strata
from rowprose.operators.layout import cached
from rowprose.operators.narrate import TEXT_COLUMNS, narrate
from rowprose.operators.updates import get_latest_updates, filter_newer_updates
from rowprose.profiles import Profile
from rowprose.streaming.job import StreamingJob

_UPDATE_SCHEMA = "update_id bigint, surveyed_at timestamp"
_SECONDS_PER_DAY = 86_400


class TextUpsertJob(StreamingJob):
    """Upserts one prompt and response per key from its latest interview. Each batch renders text only for its keys."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        profile: Profile,
        key: str = "household_id",
    ) -> None:
        super().__init__(spark, job_dir)
        self.profile = profile
        self.texts = self.table(
            "texts",
            key,
            f"{key} bigint, {_UPDATE_SCHEMA}, user_content string, assistant_content string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key = self.texts.key
        return get_latest_updates(
            stream_df.select(
                key, "update_id", "surveyed_at", *self._narrated(stream_df)
            ),
            key,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.texts.upsert(narrate(batch_df, self.profile), batch_id)

    def result(self) -> DataFrame:
        return self.texts.read()

    def _narrated(self, stream_df: DataFrame) -> list[str]:
        """Return only the columns needed to render the texts, keeping addresses and identifiers out of the state."""
        return [
            name
            for name in self.profile.columns_behind(TEXT_COLUMNS)
            if name in stream_df.columns
        ]


class DailyMissingValuesJob(StreamingJob):
    """Counts missing values per UTC survey day and column, deduplicating on `update_id`."""

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, job_dir: str, columns: Sequence[str]
    ) -> None:
        super().__init__(spark, job_dir)
        self.columns = columns
        self.days = self.table(
            "days",
            "survey_day",
            "survey_day date, counts array<bigint>, n_updates bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        epoch_seconds = unix_seconds(coalesce("surveyed_at", "received_at"))
        dated_df = stream_df.withColumn(
            "survey_day",
            date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int")),
        )
        updates_df = missing.to_presence_flags(
            dated_df, self.columns, ["update_id", "survey_day"]
        ).dropDuplicates(["update_id"])
        missing_counts = missing.missing_counts(updates_df, self.columns)
        return updates_df.groupBy("survey_day").agg(
            missing_counts, count("*").alias("n_updates")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.overwrite(batch_df, batch_id)

    def result(self) -> DataFrame:
        return missing.counts_by_column(self.days.read(), self.columns)


class StrataCountsJob(StreamingJob):
    """Counts keys per class as new interviews reclassify them. Keys without a valid label fall into class 0.

    Counts are updated incrementally rather than recomputed: each batch increments a key's new class and decrements
    its previous class.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        label_column: str,
        quota: int,
        key: str = "household_id",
        labels: LabelScheme = DECILES,
    ) -> None:
        super().__init__(spark, job_dir)
        self.label_column = label_column
        self.quota = quota
        self.labels = labels
        self.members = self.table(
            "members", key, f"{key} bigint, {_UPDATE_SCHEMA}, decile int"
        )
        self.counts = self.table("counts", "decile", "decile int, n_households bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        decile = self.labels.valid_or_zero(col(self.label_column)).alias("decile")
        return stream_df.select(self.members.key, "update_id", "surveyed_at", decile)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = filter_newer_updates(
            batch_df,
            self.members.read(batch_id),
            self.members.key,
            previous=col("decile"),
        )
        with cached(updates_df):
            self.members.upsert(updates_df, batch_id)
            deltas_df = updates_df.selectExpr(
                "stack(2, decile, 1L, previous, -1L) AS (decile, n_households)"
            )
            self.counts.overwrite(
                self._totals(deltas_df.unionByName(self.counts.read(batch_id))),
                batch_id,
            )

    def result(self) -> DataFrame:
        shortfall = when(
            col("decile") > 0, strata.shortfall(col("n_households"), self.quota)
        )
        return self._totals(self.counts.read()).withColumn("shortfall", shortfall)

    def _totals(self, counts_df: DataFrame) -> DataFrame:
        return strata.count_every_class(
            counts_df,
            "decile",
            [0, *self.labels.classes],
            "n_households",
            "n_households",
        )
