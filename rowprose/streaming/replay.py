"""Feed a streaming job from a directory of Parquet files, or backfill it from a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import StructType

from rowprose.operators.layout import shuffle_partition_count
from rowprose.operators.sample import SEED
from rowprose.sources import files
from rowprose.streaming.job import StreamingJob


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, with at most `max_files` per batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    ).parquet(input_dir)


def replay(job: StreamingJob, source_df: DataFrame, n_chunks: int = 3) -> DataFrame:
    """Replay every row of a DataFrame, unchanged, through a streaming job and return the job's result.

    Rows are randomly split into chunks that are moved to the job's `inbox` one at a time. As under a scheduler, the
    job runs once per chunk: it resumes from the previous checkpoint, processes the available data and stops.
    An interrupted replay resumes in the same way, and rerunning a completed replay is a no-op.
    """
    pending_dir = f"{job.folder}/pending"
    inbox_dir = f"{job.folder}/inbox"

    def process_available_files() -> None:
        job.start(
            watch_folder(job.spark, inbox_dir, source_df.schema),
            shuffle_partition_count(source_df),
        ).awaitTermination()

    if files.exists(job.spark, inbox_dir):
        process_available_files()
    else:
        writer = source_df.withColumn(
            "delivery", floor(rand(SEED) * n_chunks)
        ).write.partitionBy("delivery")
        writer.parquet(
            files.require_safe_to_overwrite(job.spark, pending_dir, "parquet"),
            mode="overwrite",
        )
    for chunk_dir in files.glob(job.spark, f"{pending_dir}/delivery=*"):
        files.move(job.spark, chunk_dir, f"{inbox_dir}/{chunk_dir.rpartition('=')[2]}")
        process_available_files()
    return job.result()
