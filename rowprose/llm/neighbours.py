"""Approximate nearest neighbour search by cosine similarity: an inverted file (IVF) with adaptive dimension scanning.

Each vector is assigned to the inverted *list* of its nearest centroid. Lists are stored in *cells* of bounded size;
small lists share a cell, and a large list is split across several. A query first scans its nearest lists to get a k-th
best score. That score is the pruning threshold for the remaining probed lists, where `vector_scan` can discard most
candidates after a few dimensions. Each task processes one cell and one bounded block of the queries that probe it.

The number of lists to probe depends on how clustered the vectors are, so it is calibrated against brute-force search.

Input rows have a `vec_id` and an `embedding`; other columns are ignored. A row is skipped if its id is null, or its
vector is null, zero or contains a null or non-finite value. All other rows are kept, including duplicate ids and rows.
Cosine similarity is undefined for vectors of different dimensions, so each dimension has a separate index.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rowprose.functions.literals import constant_array
from rowprose.llm.arrays import run_start_indices, run_start_mask
from rowprose.llm.tasks import to_list_array, flatten_lists
from rowprose.llm.vector_scan import (
    BLOCK_WIDTH,
    TopKScan,
    Vectors,
    as_matrix,
    column_blocks,
    random_rotation,
    unit,
)
from rowprose.llm.vectors import (
    top_k_neighbours,
    best_pairs,
    filter_finite_vectors,
    with_unique_id,
    pairs_schema,
)
from rowprose.operators.joins import lookup_join
from rowprose.workspace import materialize, scratch_scope, ship_library, store

SAMPLE_SIZE = 20_000
CELL_VALUES = 2**19

_SAMPLES_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 1024
_PAIRS_SCHEMA = pairs_schema("double")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexMetadata:
    """Index metadata sent to tasks: the rotation matrix and each list's centroid, size and cell range."""

    rotation: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    first_cells: np.ndarray
    n_cells: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.rotation)

    def nearest_first(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return all list numbers in probe order for each vector, nearest centroid first."""
        return np.argsort(
            -as_matrix(embeddings, self.dimension) @ self.centroids.T,
            axis=1,
            kind="stable",
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index stored as two tables: `vectors` with `row_no` and `list_no`, and `lists` packed in column blocks."""

    directory: IndexMetadata
    vectors: DataFrame
    lists: DataFrame
    cell_size: int


def find_neighbours(df: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Build an index of `df` for each query dimension and `search` it with the queries of that dimension."""

    def search_dimension(dimension: int) -> DataFrame:
        candidates_df, queries_df = (
            table.where(F.size("embedding") == dimension) for table in (df, queries)
        )
        with scratch_scope(df.sparkSession) as outer_scope:
            return outer_scope.materialize(
                search(build_index(candidates_df), queries_df, k), "neighbours"
            )

    return reduce(
        DataFrame.union,
        map(
            search_dimension, _count_by_dimension(_filter_valid_vectors(queries)) or [1]
        ),
    )


def build_index(
    df: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    cell_values: int = CELL_VALUES,
    seed: int = 42,
) -> VectorIndex:
    """Index all valid vectors, raising `ValueError` if their dimensions differ. An empty index returns no matches.

    Centroids are fitted to at most `sample_size` vectors. There are about sqrt(n) lists, but at most one for every 16
    sampled vectors. A cell holds about `cell_values` vector components.
    """
    valid_df = _filter_valid_vectors(df)
    (dimension, n_vectors), *other_dimensions = (
        _count_by_dimension(valid_df) or {1: 0}
    ).items()
    if other_dimensions:
        raise ValueError(
            "an index holds vectors of one length; find_neighbours takes several"
        )
    sample = unit(
        as_matrix(
            _sample_vectors(valid_df, n_vectors, sample_size, seed)["embedding"],
            dimension,
        )
    )
    centroids = _fit_centroids(
        sample, max(min(math.isqrt(n_vectors), len(sample) // _SAMPLES_PER_LIST), 1)
    )

    def assign_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(batches):
            yield pa.array((as_matrix(batch, dimension) @ centroids.T).argmax(axis=1))

    ship_library()
    vectors = with_unique_id(
        valid_df.withColumn("list_no", arrow_udf(assign_lists, "bigint")("embedding")),
        "row_no",
    )
    sizes = np.zeros(len(centroids), np.int64)
    for list_no, size in vectors.groupBy("list_no").count().collect():
        sizes[list_no] = size
    cell_size = max(cell_values // dimension, 1)
    metadata = IndexMetadata(
        random_rotation(dimension, seed),
        centroids,
        sizes,
        *_assign_list_cells(sizes, cell_size),
    )
    return VectorIndex(
        metadata,
        vectors,
        materialize(_pack_lists(vectors, metadata), "vector-lists"),
        cell_size,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    n_probes: int | None = None,
    tolerance: float = 2.1,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` of the `k` nearest vectors found per valid query row.

    `score` is the exact cosine similarity of the original vectors in double precision, and ties go to the smaller id.
    The query's self-match, one row with the same id and vector, is excluded. Each query returns `k` rows unless the
    index has fewer candidates. A query whose dimension differs from the index raises `ValueError`. `n_probes` defaults
    to the result of `calibrate_probes`, and `tolerance` is passed to `vector_scan.TopKScan`.
    """
    query_df = with_unique_id(
        _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"),
        "query_no",
    )
    dimension_matches = F.size("embedding") == index.directory.dimension
    if index.directory.sizes.any() and not query_df.where(~dimension_matches).isEmpty():
        raise ValueError(
            f"the index has vectors of length {index.directory.dimension}, but some queries do not"
        )
    query_df = query_df.where(dimension_matches)
    neg_inf = lit(-math.inf)
    scan = partial(
        _scan_lists,
        index,
        k=k + 1,
        n_probes=n_probes or calibrate_probes(index, k),
        tolerance=tolerance,
    )
    initial_pairs = materialize(
        best_pairs(scan(query_df.withColumn("floor", neg_inf), is_opening=True), k + 1),
        "nearby",
    )
    thresholds = initial_pairs.where(col("rank") == k + 1).select("query_no", "score")
    bounded_df = (
        query_df.join(thresholds, "query_no", "left")
        .withColumn("floor", coalesce("score", neg_inf))
        .drop("score")
    )
    return top_k_neighbours(
        initial_pairs.drop("rank").union(scan(bounded_df, is_opening=False)), k
    )


def calibrate_probes(
    index: VectorIndex, k: int = 5, recall: float = 0.98, n_queries: int = 256
) -> int:
    """Return the minimum number of lists to probe per query to reach `recall` on `n_queries` indexed vectors."""
    queries, ground_truth = _sample_ground_truth(index, k, n_queries)
    if not len(ground_truth):
        return 1
    ranks = index.directory.nearest_first(queries["embedding"]).argsort(axis=1)
    required_probes = (
        1
        + ranks[ground_truth["query_no"].to_numpy(), ground_truth["list_no"].to_numpy()]
    )
    n_probes = int(np.quantile(required_probes, recall, method="higher"))
    _log.info(
        "%d of %d lists hold %.3f of the true neighbours",
        n_probes,
        ranks.shape[1],
        np.mean(required_probes <= n_probes),
    )
    return n_probes


def measure_recall(
    index: VectorIndex, k: int = 5, n_queries: int = 256, **search_options: float
) -> float:
    """Return the recall of `search` on `n_queries` indexed vectors, or 1 if they have no true neighbours."""
    queries, ground_truth = _sample_ground_truth(index, k, n_queries, seed=1)
    query_df = index.vectors.sparkSession.createDataFrame(queries, index.vectors.schema)
    retrieved = Counter(
        (row.query_id, row.vec_id)
        for row in search(index, query_df, k, **search_options).collect()
    )
    expected = Counter(
        zip(
            ground_truth["query_id"].to_pylist(),
            ground_truth["vec_id"].to_pylist(),
            strict=True,
        )
    )
    return (retrieved & expected).total() / expected.total() if expected else 1.0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).where(
        exists("embedding", lambda value: value != 0)
    )


def _count_by_dimension(valid_df: DataFrame) -> dict[int, int]:
    """Count vectors by dimension. The number of rows collected is bounded by the largest dimension."""
    return dict(sorted(valid_df.groupBy(F.size("embedding")).count().collect()))


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, size: int, seed: int
) -> pa.Table:
    """Sample at most `size` rows in seeded hash order. Tasks prefilter the input to about twice that many rows."""
    sample_key = xxhash64(lit(seed), "vec_id", "embedding") / 2.0**64 + 0.5
    sample = (
        vectors.where(sample_key * n_vectors <= 2 * size + 64)
        .orderBy(sample_key, "vec_id")
        .limit(size)
        .toArrow()
    )
    # Duplicate rows share a hash, so the sample may be empty if there are few distinct rows.
    return (
        sample
        if len(sample)
        else vectors.orderBy(sample_key, "vec_id").limit(1).toArrow()
    )


def _split_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterator[Rows], size: int = _ROW_BATCH_SIZE
) -> Iterator[Rows]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first distinct vectors in the sample."""
    unique_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    centroids = sample[unique_indices[:n_lists]]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for start in range(0, len(sample), _ROW_BATCH_SIZE):
            batch = sample[start : start + _ROW_BATCH_SIZE]
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = unit(sums[is_nonzero])
    return centroids


def _assign_list_cells(
    sizes: np.ndarray, cell_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first cell and cell count, with the lists laid out contiguously."""
    return (np.cumsum(sizes) - sizes) // cell_size, -(-sizes // cell_size)


def _lookup_by_list(values: np.ndarray) -> Column:
    return constant_array(values.tolist(), "bigint")[col("list_no").cast("int")]


def _pack_lists(vectors: DataFrame, metadata: IndexMetadata) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        originals, _ = flatten_lists(group["embedding"])
        packed = {
            "ids": group["vec_id"].to_numpy(),
            "originals": originals,
            "blocks": column_blocks(
                as_matrix(originals, metadata.dimension), metadata.rotation
            ).tobytes(),
        }
        return pa.Table.from_pylist(
            [group.select(["cell", "list_no"]).slice(0, 1).to_pylist()[0] | packed]
        )

    cell = _lookup_by_list(metadata.first_cells) + pmod(
        xxhash64("row_no"), _lookup_by_list(metadata.n_cells)
    )
    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"cell bigint, list_no bigint, ids array<bigint>, originals {embedding_type}, blocks binary"
    return (
        vectors.withColumn("cell", cell)
        .groupBy("cell", "list_no")
        .applyInArrow(pack_group, schema)
    )


def _scan_lists(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    tolerance: float,
    is_opening: bool,
) -> DataFrame:
    """Return the top pairs from each query's initial lists if `is_opening`, else from its remaining probed lists."""
    metadata = index.directory

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches,
            max(CELL_VALUES // (metadata.n_cells.sum() * metadata.dimension + 1), 1),
        ):
            yield _build_probes(batch, metadata, k, n_probes, is_opening)

    def scan_group(probes: pa.Table, lists: pa.Table) -> pa.Table:
        return _scan_cell(probes, lists, metadata, k, tolerance)

    ship_library()
    template_df = queries.withColumns(
        {"cell": lit(0).cast("bigint"), "lists": array(lit(0))}
    )
    probes = materialize(
        queries.mapInArrow(route_queries, template_df.schema.toNullable()), "visits"
    )
    n_blocks = ceil(count("*") / min(index.cell_size, _ROW_BATCH_SIZE)).alias(
        "n_blocks"
    )
    block_counts = store(probes.groupBy("cell").agg(n_blocks), "crowding")
    query_blocks = lookup_join(probes, block_counts, ["cell"], ["query_no"])
    query_blocks = query_blocks.withColumn(
        "block", pmod(xxhash64("query_no"), "n_blocks")
    ).drop("n_blocks")
    replicas = lookup_join(index.lists, block_counts, ["cell"], salt_by=(), how="inner")
    replicas = replicas.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    ).drop("n_blocks")
    return (
        query_blocks.groupBy("cell", "block")
        .cogroup(replicas.groupBy("cell", "block"))
        .applyInArrow(scan_group, _PAIRS_SCHEMA)
    )


def _build_probes(
    queries: pa.RecordBatch,
    metadata: IndexMetadata,
    k: int,
    n_probes: int,
    is_opening: bool,
) -> pa.RecordBatch:
    """Return one row per query and `cell`, with the `lists` to scan in that cell.

    The initial pass (`is_opening`) takes the nearest lists until they contain `k` vectors besides the self-match.
    """
    probe_order = metadata.nearest_first(queries["embedding"])
    sizes = metadata.sizes[probe_order]
    initial_mask = np.cumsum(sizes, axis=1) - sizes <= k
    rows, ranks = np.nonzero(
        initial_mask if is_opening else ~initial_mask[:, :n_probes]
    )
    lists = probe_order[rows, ranks]
    probe_indices = np.arange(len(lists)).repeat(metadata.n_cells[lists])
    rows = rows[probe_indices]
    lists = lists[probe_indices]
    cells = (
        metadata.first_cells[lists]
        + np.arange(len(probe_indices))
        - run_start_indices(probe_indices)
    )
    order = np.lexsort((cells, rows))
    rows = rows[order]
    cells = cells[order]
    lists = lists[order]
    starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(cells))
    probes = queries.take(rows[starts]).append_column("cell", pa.array(cells[starts]))
    return probes.append_column(
        "lists", to_list_array(lists.astype(np.int32), np.append(starts, len(lists)))
    )


def _scan_cell(
    probes: pa.Table, lists: pa.Table, metadata: IndexMetadata, k: int, tolerance: float
) -> pa.Table:
    originals = as_matrix(probes["embedding"], metadata.dimension)
    queries = Vectors(
        probes["query_id"].to_numpy(),
        originals,
        column_blocks(originals, metadata.rotation),
    )
    scan = TopKScan(queries, probes["floor"].to_numpy(), k, tolerance)
    probed_lists, query_indices = flatten_lists(probes["lists"])
    for list_row in lists.sort_by("list_no").to_pandas().itertuples():
        if list_row.list_no in probed_lists:
            candidates = Vectors(
                list_row.ids,
                as_matrix(list_row.originals, metadata.dimension),
                np.frombuffer(list_row.blocks, np.float32).reshape(
                    -1, len(list_row.ids), BLOCK_WIDTH
                ),
            )
            scan.visit(query_indices[probed_lists == list_row.list_no], candidates)
    return scan.best(probes["query_no"].to_numpy())


def _sample_ground_truth(
    index: VectorIndex, k: int, n_queries: int, seed: int = 0
) -> tuple[pa.Table, pa.Table]:
    """Return a sample of up to `n_queries` indexed vectors and their exact neighbours with `query_no` and `list_no`."""
    dimension = index.directory.dimension
    queries = _sample_vectors(
        index.vectors, int(index.directory.sizes.sum()), n_queries, seed
    )
    query_ids = queries["vec_id"].to_numpy()
    row_nos = queries["row_no"].to_numpy()
    unit_queries = unit(as_matrix(queries["embedding"], dimension))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            batch = batch.sort_by("vec_id")
            ids = batch["vec_id"].to_numpy()
            # Round so that duplicate vectors tie regardless of their position in the matrix product.
            scores = (
                unit_queries @ unit(as_matrix(batch["embedding"], dimension)).T
            ).round(12)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            rows = np.arange(len(top_indices)).repeat(top_indices.shape[1])
            cols = top_indices.ravel()
            is_self = batch["row_no"].to_numpy()[cols] == row_nos[rows]
            pairs = {
                "query_id": query_ids[rows],
                "vec_id": ids[cols],
                "score": scores[rows, cols],
                "is_own": is_self,
            }
            yield pa.record_batch(
                {"query_no": rows, **pairs, "list_no": batch["list_no"].take(cols)}
            )

    ship_library()
    scored_df = index.vectors.mapInArrow(
        score_batches, f"{_PAIRS_SCHEMA}, list_no bigint"
    )
    return queries, top_k_neighbours(scored_df, k, "query_no", "list_no").toArrow()
