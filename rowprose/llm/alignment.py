"""Token alignment between two tokenizers over a corpus, for transferring embeddings or logits across vocabularies.

See `tokenizer_pair` for the definitions of groups and links. An id pair's *count* is its document frequency: the number
of documents in which it is linked.

Most groups consist of one A token and its *exact match*, the B token with the same bytes (`twin` in column and field
names). These links are counted by A id in one vocabulary-sized vector per task, and only the vectors are merged. Only
links from irregular groups are shuffled as pairs. Exact matches that overlap within an irregular group also go into
the vector, so each pair is counted in one place and each document counts once.

    aligned = materialize(align(docs, pair), "aligned")
    counts = count_links(aligned, pair)
    counts.table().where("is_best")    # the best mapping for each A id
    score_links(aligned, counts)       # alignment consistency per document
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    expr,
    inline,
    monotonically_increasing_id,
)

from rowprose.functions.literals import quoted
from rowprose.llm.tasks import fields, flatten_lists, map_slices, encode_utf8
from rowprose.llm.tokenizer_pair import AlignedTexts, TokenizerPair
from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import with_partition_bucket
from rowprose.workspace import SizedTable, materialize, ship_library, store

OUTPUTS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "groups": "array<struct<a_ids: array<int>, b_ids: array<int>>>",
    "notation": "string",
    "twin_links": "array<struct<a_id: int, times: int>>",
    "other_links": "array<struct<a_id: int, b_id: int, times: int>>",
}
SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
LINK_COLUMNS = ("twin_links", "other_links")

# Larger batches benefit from more repeated words.
_ALIGN_BATCH_BYTES = 4 * 1024 * 1024
_COUNT_VECTOR_SCHEMA = "counts binary"


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of all linked id pairs.

    Attributes:
        twins: The id of the exact-match B token, indexed by A id.
        twin_counts: The count of the exact-match pair, indexed by A id.
        highest: The maximum pair count, indexed by A id.
        others: All remaining pairs, materialized with the same schema as `table`.
    """

    twins: np.ndarray
    twin_counts: np.ndarray
    highest: np.ndarray
    others: SizedTable

    def table(self) -> DataFrame:
        """Return `a_id`, `b_id`, `n_documents` and `is_best` (top count for the A id, with ties) per linked pair."""
        a_ids = np.flatnonzero(self.twin_counts).astype(np.int32)
        columns = (
            a_ids,
            self.twins[a_ids],
            self.twin_counts[a_ids],
            (self.twin_counts == self.highest)[a_ids],
        )
        other_pairs = self.others.frame
        return other_pairs.union(
            other_pairs.sparkSession.createDataFrame(
                pa.table(columns, other_pairs.columns), other_pairs.schema
            )
        )


def align(
    docs: DataFrame,
    pair: TokenizerPair,
    outputs: Sequence[str] = (*SIZE_COLUMNS, *LINK_COLUMNS),
) -> DataFrame:
    """Align each document's tokens and return `doc_id`, `row_no` (unique once materialized) and the selected `outputs`.

        n_a, n_b, n_groups, n_links  token, group and link counts
        groups                       each group's token ids from both tokenizers, in order
        notation                     the groups as a string: `a1,a2|b1;a3|b2,b3`
        twin_links, other_links      each distinct linked pair and its occurrence count in the text (`times`)

    Special token names are treated as plain text. A text yields no tokens if it is null or empty, or if it does not
    round-trip through both tokenizers (B, for example, does not preserve U+2581). Texts are never truncated, so memory
    use grows with text length. Duplicate rows are preserved, extra columns are ignored, and empty input returns no
    rows. No shuffle is required.
    """
    if not outputs or not set(outputs) <= set(OUTPUTS):
        raise ValueError(f"outputs must be some of {', '.join(OUTPUTS)}")
    broadcast_pair = docs.sparkSession.sparkContext.broadcast(pair)

    def align_batch(texts: pa.Array) -> pa.Array:
        batch = AlignedTexts(texts, broadcast_pair.value)
        return pa.StructArray.from_arrays(
            [getattr(batch, name)() for name in outputs], list(outputs)
        )

    schema = ", ".join(f"{name}: {OUTPUTS[name]}" for name in outputs)
    aligned = map_slices(
        align_batch,
        f"struct<{schema}>",
        encode_utf8("text"),
        n_bytes=_ALIGN_BATCH_BYTES,
    )
    return docs.select("doc_id", fields(aligned)).withColumn(
        "row_no", monotonically_increasing_id()
    )


def count_links(aligned: DataFrame, pair: TokenizerPair) -> LinkCounts:
    """Count linked pairs in a materialized `align` result with `LINK_COLUMNS`. Duplicate rows count separately."""
    exact_match_counts = _count_exact_match_links(aligned, len(pair.twins))
    links_by_pair = aligned.select(inline("other_links")).groupBy("a_id", "b_id")
    other_counts = materialize(
        links_by_pair.agg(count("*").alias("n_documents")), "pair-counts"
    )
    other_max_counts = (
        other_counts.groupBy("a_id")
        .agg(F.max("n_documents").alias("highest"))
        .toArrow()
    )
    a_ids = other_max_counts["a_id"].to_numpy()
    max_counts = exact_match_counts.copy()
    max_counts[a_ids] = np.maximum(
        max_counts[a_ids], other_max_counts["highest"].to_numpy()
    )
    # Safe to broadcast: at most one row per A id.
    max_counts_df = aligned.sparkSession.createDataFrame(
        other_max_counts.set_column(1, "highest", pa.array(max_counts[a_ids]))
    )
    flagged_pairs = other_counts.join(broadcast(max_counts_df), "a_id").withColumn(
        "is_best", expr("n_documents = highest")
    )
    return LinkCounts(
        pair.twins,
        exact_match_counts,
        max_counts,
        store(flagged_pairs.drop("highest"), "best-pairs"),
    )


def score_links(aligned: DataFrame, counts: LinkCounts) -> DataFrame:
    """Score a materialized `align` result, replacing `LINK_COLUMNS` and `row_no` with two per-row link aggregates.

    `n_best` counts the links whose pair has the highest count for its A id, and `count_sum` sums the pair counts of all
    links. `counts` may come from another corpus; missing pairs contribute to neither. Rows without tokens score zero.
    """
    links = aligned.select("row_no", inline("other_links"))
    links_by_row = lookup_join(
        links, counts.others, ["a_id", "b_id"], ["row_no"], "inner"
    ).groupBy("row_no")
    agg_exprs = (
        "sum(if(is_best, times, 0)) AS _other_best",
        "sum(times * n_documents) AS _other_sum",
    )
    passthrough_columns = [
        quoted(name)
        for name in aligned.columns
        if name not in (*LINK_COLUMNS, "row_no")
    ]
    exact_match_scores = aligned.select(
        *passthrough_columns,
        "row_no",
        fields(_score_exact_match_links(aligned.sparkSession, counts)),
    )
    return exact_match_scores.join(
        links_by_row.agg(*map(expr, agg_exprs)), "row_no", "left"
    ).selectExpr(
        *passthrough_columns,
        "_twin_best + coalesce(_other_best, 0) AS n_best",
        "_twin_sum + coalesce(_other_sum, 0) AS count_sum",
    )


def _count_exact_match_links(aligned: DataFrame, vocab_size: int) -> np.ndarray:
    """Count exact-match links by A id. Task vectors are summed per bucket, then globally, to limit fan-in."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield sum_to_batch(
            np.bincount(flatten_lists(batch["a_id"])[0], minlength=vocab_size)
            for batch in batches
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield sum_to_batch(
            np.frombuffer(vector.as_buffer(), "<i8")
            for batch in batches
            for vector in batch["counts"]
        )

    def sum_to_batch(vectors: Iterator[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            {"counts": [sum(vectors, np.zeros(vocab_size, "<i8")).tobytes()]}
        )

    ship_library()
    task_counts = aligned.select("twin_links.a_id").mapInArrow(
        count_partition, _COUNT_VECTOR_SCHEMA
    )
    bucket_counts = (
        with_partition_bucket(task_counts)
        .repartition("_lane")
        .mapInArrow(merge_counts, _COUNT_VECTOR_SCHEMA)
    )
    total = (
        bucket_counts.repartition(1)
        .mapInArrow(merge_counts, _COUNT_VECTOR_SCHEMA)
        .first()
    )
    return (
        np.frombuffer(total.counts, "<i8") if total else np.zeros(vocab_size, np.int64)
    )


def _score_exact_match_links(spark: SparkSession, counts: LinkCounts) -> Column:
    is_best = (counts.twin_counts == counts.highest) & (counts.highest > 0)
    broadcast_weights = spark.sparkContext.broadcast(
        {"_twin_best": is_best, "_twin_sum": counts.twin_counts}
    )

    def compute_weighted_sums(links: pa.Array) -> pa.Array:
        a_ids, occurrences = (
            column.to_numpy().astype(np.int64) for column in links.flatten().flatten()
        )
        offsets = np.append(0, links.value_lengths().to_numpy().cumsum())
        sums = [
            np.diff(np.append(0, (weights[a_ids] * occurrences).cumsum())[offsets])
            for weights in broadcast_weights.value.values()
        ]
        return pa.StructArray.from_arrays(sums, list(broadcast_weights.value))

    return arrow_udf(compute_weighted_sums, "_twin_best bigint, _twin_sum bigint")(
        "twin_links"
    )
