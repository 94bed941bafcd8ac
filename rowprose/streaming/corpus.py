"""Streaming jobs over corpus lines (`line_id`, `file_name` and `raw_line`). Each line is parsed once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from rowprose.functions.chat import DECILES, LabelScheme
from rowprose.operators import exposure, records, sample
from rowprose.operators.layout import cached
from rowprose.operators.validate import DEFAULT_CHECKS, Checks, explode_violations
from rowprose.streaming.job import StreamingJob

_LINE_COLUMNS = ("line_id", "file_name")
_VIOLATIONS_SCHEMA = "line_id bigint, file_name string, seq int, rule string, message_index int, detail string"
_SAMPLE_SCHEMA = "decile int, slot bigint, line_id bigint, record string, n_seen bigint"
_FILE_COUNT_COLUMNS = (
    "n_records",
    "n_structure_errors",
    "n_leak_errors",
    "n_over_limit",
)


class CorpusAuditJob(StreamingJob):
    """Appends every violation to `violations` and maintains per-file error and token length metrics."""

    def __init__(
        self, spark: SparkSession, folder: str, checks: Checks = DEFAULT_CHECKS
    ) -> None:
        super().__init__(spark, folder)
        self.checks = checks
        count_fields = ", ".join(f"{name} bigint" for name in _FILE_COUNT_COLUMNS)
        self.files = self.table(
            "files", "file_name", f"file_name string, {count_fields}, max_tokens bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        check_exprs = (
            self.checks.structure.alias("structure"),
            self.checks.leaks.alias("leaks"),
        )
        return records.with_tokens(records.parse_lines(stream)).select(
            *_LINE_COLUMNS, "is_json", "tokens", *check_exprs
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            violations = explode_violations(
                batch, _LINE_COLUMNS, concat("structure", "leaks")
            )
            violations.write.parquet(
                self.batch_folder("violations", batch_id), mode="overwrite"
            )
            batch_metrics = batch.selectExpr(
                "file_name",
                "bigint(is_json IS NOT NULL) AS n_records",
                "size(structure) AS n_structure_errors",
                "size(leaks) AS n_leak_errors",
                f"if(tokens > {self.checks.token_limit:d}, 1, 0) AS n_over_limit",
                "tokens AS max_tokens",
            )
            previous_metrics = self.files.read(batch_id).join(
                batch.select("file_name").distinct(), "file_name", "left_semi"
            )
            sums = (F.sum(name).alias(name) for name in _FILE_COUNT_COLUMNS)
            per_file = batch_metrics.unionByName(previous_metrics).groupBy("file_name")
            self.files.upsert(
                per_file.agg(*sums, F.max("max_tokens").alias("max_tokens")), batch_id
            )

    def result(self) -> DataFrame:
        return self.files.read().withColumn(
            "passed", expr("n_structure_errors + n_leak_errors = 0")
        )

    def violations(self) -> DataFrame:
        """Return all violations recorded so far."""
        return self.appended("violations", _VIOLATIONS_SCHEMA)


class LeakAlertJob(StreamingJob):
    """Appends an alert for each record containing an identifier from the register. Alerts report counts, never values.

    `id_columns` maps each identifier type to its register column. The register is deduplicated into an identifier index
    once, when the job is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame,
        id_columns: Mapping[str, str],
    ) -> None:
        super().__init__(spark, folder)
        self.index = exposure.build_identifier_index(register, id_columns)
        self.schema = ", ".join(
            [
                "line_id bigint",
                "file_name string",
                *(f"n_{id_type}s int" for id_type in id_columns),
            ]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return exposure.extract_long_numbers(
            records.parse_records(stream), _LINE_COLUMNS
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            alerts = exposure.count_registered_numbers(batch, self.index, _LINE_COLUMNS)
            alerts.write.parquet(
                self.batch_folder("alerts", batch_id), mode="overwrite"
            )

    def result(self) -> DataFrame:
        return self.appended("alerts", self.schema)


class StratifiedSampleJob(StreamingJob):
    """Maintains a uniform sample of at most `quota` records per class without rereading the corpus.

    Uses bottom-k sampling: the records with the smallest sampling keys in the whole stream are always in either the
    previous sample or the new batch, so the result does not depend on arrival order or batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quota: int,
        labels: LabelScheme = DECILES,
        seed: int = sample.SEED,
    ) -> None:
        if quota < 1:
            raise ValueError("the quota must be at least 1")
        super().__init__(spark, folder)
        self.quota = quota
        self.labels = labels
        self.seed = seed
        self.kept = self.table("sample", "line_id", _SAMPLE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        labelled = records.with_label(records.parse_records(stream), self.labels)
        return labelled.filter(col("decile").isNotNull()).select(
            "decile", "line_id", "record"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_sample = self.kept.read(batch_id)
        with cached(batch):
            counts = (
                previous_sample.filter("slot = 1")
                .select("decile", "n_seen")
                .union(batch.select("decile", lit(1)))
            )
            class_totals = counts.groupBy("decile").agg(F.sum("n_seen").alias("n_seen"))
            candidates = batch.unionByName(previous_sample.select(*batch.columns))
            sampled = sample.sample_per_stratum(
                candidates, ["decile"], ["line_id"], self.quota, self.seed
            )
            self.kept.overwrite(sampled.join(class_totals, "decile"), batch_id)

    def result(self) -> DataFrame:
        return self.kept.read()
