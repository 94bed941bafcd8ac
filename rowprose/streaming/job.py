"""Base class for streaming jobs, with one directory for output and checkpoints, and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowprose.session import setting
from rowprose.sources import files
from rowprose.sources.keyed_table import KeyedTable
from rowprose.workspace import scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State grows with the number of keys. RocksDB keeps it on disk, and changelog checkpointing saves only each batch's changes.
_STATE_DEFAULTS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


class StreamingJob(ABC):
    """A streaming job that keeps its output and checkpoint in `job_dir`, which must be accessible to all executors.

    Spark reruns the last batch if a job stops before committing it. Each batch therefore writes only under its own
    batch id and reads only earlier ids, so a retry overwrites its own output and leaves completed batches untouched.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Without a trigger, process the available data and stop.

        `partitions` overrides the session's shuffle partitions for this job. Every batch commits every state
        partition, and Spark fixes the partition count permanently on the first run. State is kept off-heap in RocksDB
        unless the session configures another state store. The session config is restored afterwards.
        """
        session = stream_df.sparkSession
        default_conf = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if session.conf.get(key, None) is None
        }
        with ExitStack() as stack:
            for key, value in {
                **default_conf,
                "spark.sql.shuffle.partitions": partitions,
            }.items():
                stack.enter_context(setting(session, key, value))
            return (
                self.prepare(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(self._store_and_clean_up)
                .start()
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones, that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch's inserts and updates. Its scratch tables are deleted when the batch ends."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result written so far."""

    def table(self, name: str, key: str, schema: str) -> KeyedTable:
        """Return a keyed table in the job directory. Use the batch id as the version when writing to it."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", key, schema)

    def batch_folder(self, name: str, batch_id: int) -> str:
        """Return the directory where a batch appends to the output `name`. Directory names sort in batch order."""
        return f"{self.folder}/{name}/{batch_id:010d}"

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read all Parquet rows that batches have appended to the output `name`."""
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    def _store_and_clean_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)
