"""Exact top-k search by inner product or Euclidean distance.

Candidates and queries are hash-partitioned into *blocks* of bounded size, and a task scans one block of each with
`segment_scan`. Candidate blocks are scanned in *rounds*: the first block, then up to the 16th, then up to the 256th,
and so on. After each round, a query's k-th best score so far becomes its threshold for the next. The bounds therefore
prune progressively more pairs, and a round returns about 16 * k pairs per query regardless of its block count. Rows are
partitioned by a generated unique id, so duplicate vectors or ids cannot cause skew.

Input rows have a `vec_id` and an `embedding`; extra columns are ignored. Rows with a null id, a null vector, or a null
or non-finite component are skipped. Zero vectors and empty vectors are included.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rowprose.llm.segment_scan import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    VectorBlock,
    TopKScanner,
    compute_tightening_shift,
)
from rowprose.llm.tasks import flatten_lists
from rowprose.llm.vectors import (
    top_k_neighbours,
    best_pairs,
    filter_finite_vectors,
    with_unique_id,
    pairs_schema,
)
from rowprose.operators.joins import lookup_join
from rowprose.workspace import (
    SizedTable,
    materialize,
    scratch_scope,
    ship_library,
    store,
)

BLOCK_VALUES = 2**21

_ROUND_GROWTH_FACTOR = 16
# Split small tables into one block per core, provided each block gets about this many vectors or more.
_MIN_VECTORS = 1024
_INT64 = np.iinfo(np.int64)


@dataclass(frozen=True)
class _BlockedVectors:
    """Materialized `rows` with `row_no`, `length` and `block` columns, and a `layout` of `n_blocks` per `length`."""

    rows: DataFrame
    layout: SizedTable


def search(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    measure: str = INNER_PRODUCT,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` best matches for each query row as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Matches are ranked by highest `inner_product` or lowest `squared_distance`, with ties broken by the smaller id. If
    all components are integers, scores are integers and the job fails on 64-bit overflow. Otherwise scores are
    doubles. `block_values` is the approximate number of values per block and does not affect results.

    A query's candidates are all rows of the same dimension, excluding one self-match with the same id and vector.
    Duplicate rows therefore match each other, and each duplicate query gets its own results. If either input is empty,
    the result is empty.
    """
    if k < 1 or measure not in (INNER_PRODUCT, SQUARED_DISTANCE):
        raise ValueError(
            f"k must be at least 1, and the measure {INNER_PRODUCT} or {SQUARED_DISTANCE}"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (rows, queries)
    )
    score_type = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    ship_library()
    with scratch_scope(rows.sparkSession) as outer_workspace:
        candidates, blocked_queries = (
            _assign_blocks(df, score_type, block_values) for df in (rows, queries)
        )
        packed_candidates = replace(
            candidates,
            rows=materialize(
                _pack_blocks(candidates.rows.drop("row_no")), "vector-blocks"
            ),
        )
        pairs = rows.sparkSession.createDataFrame([], pairs_schema(score_type)).limit(0)
        for block_range in _iter_rounds(
            candidates.layout.frame.agg(F.max("n_blocks")).first()[0] or 0
        ):
            top_pairs = (
                materialize(best_pairs(pairs, k + 1), "leaders")
                if block_range.start
                else best_pairs(pairs, k + 1)
            )
            packed_queries = replace(
                blocked_queries,
                rows=_pack_blocks(
                    _with_score_thresholds(
                        blocked_queries.rows, top_pairs.where(col("rank") == k + 1)
                    )
                ),
            )
            pairs = top_pairs.drop("rank").union(
                _scan_round(
                    packed_queries,
                    packed_candidates,
                    block_range,
                    TopKScanner(k + 1, measure),
                    score_type,
                )
            )
        matches = outer_workspace.materialize(
            top_k_neighbours(pairs, k), "best-matches"
        )
    return (
        matches
        if measure == INNER_PRODUCT
        else matches.withColumn("score", F.abs("score"))
    )


def _iter_rounds(n_blocks: int) -> Iterator[range]:
    block_range = range(1)
    while block_range.start < n_blocks:
        yield block_range
        block_range = range(block_range.stop, block_range.stop * _ROUND_GROWTH_FACTOR)


def _assign_blocks(
    df: DataFrame, score_type: str, block_values: int
) -> _BlockedVectors:
    columns = {
        "embedding": col("embedding").cast(f"array<{score_type}>"),
        "length": size("embedding"),
    }
    rows = with_unique_id(filter_finite_vectors(df).withColumns(columns), "row_no")
    n_rows = count("*")
    n_cores = lit(df.sparkSession.sparkContext.defaultParallelism)
    n_blocks = greatest(
        n_rows * (col("length") + 1) / block_values,
        least(n_rows / _MIN_VECTORS, n_cores),
    )
    layout = store(
        rows.groupBy("length").agg(ceil(n_blocks).alias("n_blocks")), "block-layout"
    )
    rows_with_layout = lookup_join(rows, layout, ["length"], ["row_no"], "inner")
    return _BlockedVectors(
        rows_with_layout.withColumn("block", pmod(xxhash64("row_no"), "n_blocks")).drop(
            "n_blocks"
        ),
        layout,
    )


def _with_score_thresholds(queries: DataFrame, cutoff_pairs: DataFrame) -> DataFrame:
    """Add the score (`floor`) and id (`floor_id`) a candidate must beat. Queries with no cutoff yet accept any pair."""
    min_score = (
        int(_INT64.min)
        if isinstance(cutoff_pairs.schema["score"].dataType, IntegralType)
        else -math.inf
    )
    thresholds = cutoff_pairs.selectExpr(
        "query_no AS row_no", "score AS floor", "vec_id AS floor_id"
    )
    defaults = {"floor": min_score, "floor_id": int(_INT64.max)}
    queries_with_thresholds = queries.join(thresholds, "row_no", "left")
    return queries_with_thresholds.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def _pack_blocks(rows: DataFrame) -> DataFrame:
    """Serialize each block to one row, with non-key columns as NumPy `arrays`. Integer vectors are downcast to fit."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        values = flatten_lists(block["embedding"])[0].reshape(
            len(block), block["length"][0].as_py()
        )
        if values.dtype == np.int64:
            values = values.astype(
                np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
            )
        metadata = block.drop_columns(["length", "block", "embedding"])
        buffer = io.BytesIO()
        np.savez(
            buffer,
            values=values,
            **{name: metadata[name].to_numpy() for name in metadata.column_names},
        )
        return (
            block.select(["length", "block"])
            .slice(0, 1)
            .append_column("arrays", [[buffer.getvalue()]])
        )

    return rows.groupBy("length", "block").applyInArrow(
        pack_block, "length int, block bigint, arrays binary"
    )


def _scan_round(
    queries: _BlockedVectors,
    candidates: _BlockedVectors,
    block_range: range,
    scanner: TopKScanner,
    score_type: str,
) -> DataFrame:
    """Scan each packed query block against every candidate block in `block_range` with the same vector dimension."""
    last_block = least("n_blocks", lit(block_range.stop)) - 1
    query_replicas = lookup_join(
        queries.rows, candidates.layout, ["length"], ["block"], "inner"
    ).where(last_block >= block_range.start)
    query_replicas = query_replicas.select(
        "length",
        "block",
        explode(sequence(lit(block_range.start), last_block)),
        "arrays",
    )
    round_candidates = candidates.rows.where(
        col("block").between(block_range.start, block_range.stop - 1)
    )
    candidate_replicas = lookup_join(
        round_candidates, queries.layout, ["length"], ["block"], "inner"
    )
    candidate_replicas = candidate_replicas.select(
        "length", explode(sequence(lit(0), col("n_blocks") - 1)), "block", "arrays"
    )
    tile_keys = ("length", "query_block", "candidate_block")
    left, right = (
        df.toDF(*tile_keys, "arrays").groupBy(*tile_keys)
        for df in (query_replicas, candidate_replicas)
    )
    return left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: _scan_tile(
            query_block, candidate_block, scanner
        ),
        pairs_schema(score_type),
    )


def _scan_tile(
    query_block: pa.Table, candidate_block: pa.Table, scanner: TopKScanner
) -> pa.Table:
    if not len(query_block) or not len(candidate_block):
        return pa.table({})
    query_arrays, candidate_arrays = (
        dict(np.load(io.BytesIO(block["arrays"][0].as_py())))
        for block in (query_block, candidate_block)
    )
    candidate_mask = _first_k_duplicates_mask(candidate_arrays["values"], scanner.k)
    shift = compute_tightening_shift(candidate_arrays["values"][candidate_mask])
    queries = VectorBlock.of(query_arrays["vec_id"], query_arrays["values"], shift)
    candidates = VectorBlock.of(
        candidate_arrays["vec_id"][candidate_mask],
        candidate_arrays["values"][candidate_mask],
        shift,
    )
    query_indices, candidate_indices, scores = scanner.best(
        queries, query_arrays["floor"], candidates
    )
    query_ids = queries.ids[query_indices]
    candidate_ids = candidates.ids[candidate_indices]
    is_self_match = query_ids == candidate_ids
    is_self_match[is_self_match] = (
        queries.values[query_indices[is_self_match]]
        == candidates.values[candidate_indices[is_self_match]]
    ).all(axis=1)
    pairs = {
        "query_no": query_arrays["row_no"][query_indices],
        "query_id": query_ids,
        "vec_id": candidate_ids,
        "score": scores,
        "is_own": is_self_match,
    }
    return pa.table(pairs).filter(
        (scores > query_arrays["floor"][query_indices])
        | (candidate_ids <= query_arrays["floor_id"][query_indices])
    )


def _first_k_duplicates_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Flag the first `k` occurrences of each vector. Rows are sorted by id, so later ones cannot reach the top k."""
    vectors = pd.Series([row.tobytes() for row in values])
    return vectors.groupby(vectors, sort=False).cumcount().to_numpy() < k
