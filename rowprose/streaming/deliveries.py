"""Build a corpus from CSV deliveries as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowprose.operators.layout import cached, run_concurrently
from rowprose.plans.build import (
    csv_chat_records,
    parse_for_chat,
    write_corpus,
    write_quarantine,
)
from rowprose.profiles import Profile
from rowprose.sources.byte_chunks import CHUNK_BYTES
from rowprose.sources.deliveries import WHOLE_FILE_BYTES, read_deliveries
from rowprose.streaming.job import StreamingJob
from rowprose.workspace import PROSE_TABLE_OPTIONS, materialize

_RECORDS_SCHEMA = "file_id bigint, record_no bigint, system_content string, user_content string, assistant_content string"


class CorpusBuildJob(StreamingJob):
    """Deduplicates files, appends their output to `corpus` and `quarantine`, and stores text and lineage in `records`.

    The stream follows `rowprose.sources.deliveries.DELIVERIES_SCHEMA`. The deduplication state holds one ID per file.
    Files larger than `whole_file_bytes` are split into records in parallel, in chunks of about `chunk_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        default_encoding: str = "utf-8",
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> None:
        super().__init__(spark, folder)
        self.profile = profile
        self.default_encoding = default_encoding
        self.limits = {"whole_file_bytes": whole_file_bytes, "chunk_bytes": chunk_bytes}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["file_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            blocks = read_deliveries(batch, self.default_encoding, **self.limits)
            parsed = materialize(parse_for_chat(blocks, self.profile), "parsed")
            run_concurrently(
                self.spark,
                lambda: self._append_records(parsed, batch_id),
                lambda: write_quarantine(
                    parsed, self.batch_folder("quarantine", batch_id)
                ),
            )

    def result(self) -> DataFrame:
        return self.appended("records", _RECORDS_SCHEMA)

    def _append_records(self, parsed: DataFrame, batch_id: int) -> None:
        path = self.batch_folder("records", batch_id)
        csv_chat_records(parsed, self.profile).write.options(
            **PROSE_TABLE_OPTIONS
        ).parquet(path, mode="overwrite")
        write_corpus(
            self.spark.read.schema(_RECORDS_SCHEMA).parquet(path),
            self.batch_folder("corpus", batch_id),
            parsed,
        )
