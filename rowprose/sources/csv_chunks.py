"""Convert line-aligned chunks into blocks of complete CSV records, handling multiline quoted fields.

Whether a chunk starts inside quotes depends on the preceding chunks. The final quote state is computed for both cases,
and a window over one small summary row per chunk resolves the actual state. Records that were split across chunks
are then reassembled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lag,
    last,
    lit,
    min_by,
    nullif,
    transform,
    when,
)

from rowprose.functions import csv_text
from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import with_columns_no_pushdown
from rowprose.sources.byte_chunks import move_prefix_to_owner, join_chunk_metadata
from rowprose.workspace import materialize, store


def chunks_to_blocks(
    chunks: DataFrame, encoding: str, traced: bool = False
) -> DataFrame:
    """Convert `rowprose.sources.byte_chunks` chunks into `rowprose.sources.deliveries` blocks."""
    decoded = with_columns_no_pushdown(
        chunks, text=csv_text.decode(col("content"), encoding, col("starts_file"))
    )
    aligned = _align_record_boundaries(decoded.drop("content"))
    return _build_blocks(aligned, _summarise_chunks(aligned), traced)


def _align_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Move any partial record at the start of a chunk to the earlier chunk where that record begins."""
    text = col("text")
    quote_prefixed = concat(lit('"'), text)
    quote_states = with_columns_no_pushdown(
        chunks,
        opens=csv_text.ends_inside_quotes(text),
        stays_open=~text.contains('"') | csv_text.ends_inside_quotes(quote_prefixed),
        n_moved=when(
            text.contains('"'),
            nullif(csv_text.first_record_length(quote_prefixed), lit(0)) - 1,
        ),
    )
    return move_prefix_to_owner(
        join_chunk_metadata(chunks, _find_mid_record_splits(quote_states.drop("text"))),
        "text",
    )


def _find_mid_record_splits(quote_states: DataFrame) -> DataFrame:
    """Return the chunks that start inside quotes, each with the `owner` chunk where its first record begins.

    `opens` and `stays_open` indicate whether a chunk ends inside quotes when it starts outside or inside them,
    respectively. If they are equal, the chunk resets the quote state to that value; otherwise it preserves or flips it.
    The current state is thus the last reset value plus the flips since, modulo 2. No text is moved for an unclosed quote.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("chunk")
    opens = col("opens")
    stays_open = col("stays_open")
    starts_in_quotes = col("inside")
    last_reset = last(
        when(opens == stays_open, opens.cast("int") + col("flips")), True
    ).over(running_window)
    record_end_chunk = when(
        ~starts_in_quotes | col("n_moved").isNotNull(), col("chunk")
    )
    return (
        quote_states.withColumn(
            "flips", count_if(opens & ~stays_open).over(running_window)
        )
        .withColumn(
            "ends_inside",
            (col("flips") + coalesce(last_reset, lit(0))).bitwiseAND(1) == 1,
        )
        .withColumn("inside", lag("ends_inside", default=False).over(running_window))
        .withColumn(
            "owner",
            F.max(record_end_chunk).over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("last_end", F.max(record_end_chunk).over(file_window))
        .filter(starts_in_quotes & (col("chunk") <= col("last_end")))
        .select("file_id", "chunk", "owner", "n_moved")
    )


def _summarise_chunks(chunks: DataFrame) -> DataFrame:
    """Materialize only `n_lines`, `n_records` and `first_record` per chunk, to avoid storing a copy of the whole file."""
    text = col("text")
    with_records = chunks.withColumns(
        {"n_lines": csv_text.count_lines(text), "records": csv_text.split_records(text)}
    )
    summary_exprs = (
        "n_lines",
        "size(records) AS n_records",
        "get(records, 0) AS first_record",
    )
    return materialize(
        with_records.selectExpr("file_id", "chunk", *summary_exprs), "csv-outline"
    )


def _build_blocks(chunks: DataFrame, summaries: DataFrame, traced: bool) -> DataFrame:
    """Add the file header and offsets to each record-aligned chunk, and remove the header row from the records."""
    running_window = Window.partitionBy("file_id").orderBy("chunk")
    first_record = min_by("first_record", when(col("n_records") > 0, col("chunk")))
    headers = store(
        summaries.groupBy("file_id").agg(first_record.alias("header_record")),
        "csv-headers",
    )
    offsets = summaries.select(
        "file_id",
        "chunk",
        "n_lines",
        "n_records",
        (F.sum("n_records").over(running_window) - col("n_records")).alias("earlier"),
        (F.sum("n_lines").over(running_window) - col("n_lines")).alias("lines_before"),
    )
    has_header = (col("earlier") == 0).cast("int")
    record_arrays = csv_text.build_record_arrays(col("text"), traced)
    if traced:
        record_arrays["source_lines"] = transform(
            record_arrays["source_lines"], lambda line: line + col("lines_before")
        )
    return lookup_join(
        join_chunk_metadata(chunks, offsets), headers, ["file_id"], ["chunk"]
    ).select(
        "file_id",
        csv_text.parse_header(col("header_record")).alias("header"),
        "starts_file",
        greatest(col("n_lines") - col("starts_file").cast("int"), lit(0)).alias(
            "n_lines"
        ),
        (col("earlier") - 1 + has_header).alias("records_before"),
        *(
            F.slice(values, 1 + has_header, col("n_records")).alias(name)
            for name, values in record_arrays.items()
        ),
    )
