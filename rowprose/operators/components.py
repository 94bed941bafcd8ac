"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node
merges into a nearby node of low priority, and the process repeats on the contracted graph. With random priorities
the graph shrinks by a constant factor per step, so even a long chain takes O(log n) steps.
Once the remaining graph is small enough, it is solved in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from rowprose.operators.joins import fits_broadcast, lookup_join
from rowprose.workspace import SizedTable, ship_library, store

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node` in the undirected edges `(a, b)`, excluding nodes with only self-loops.

    A component is identified by one of its nodes. Each step's graph is written to scratch space, so a lost executor
    costs at most one step, and fully contracted components are excluded from later steps.
    """
    graph = _normalise_edges(edges)
    merges: list[SizedTable] = []
    while graph.n_rows > edges_per_task:
        leaders = _elect_leaders(graph, step=len(merges))
        merges.append(leaders)
        partly_relabelled = _replace_with_leaders(
            graph.frame, "a", leaders, salt_by="b"
        )
        graph = _normalise_edges(
            _replace_with_leaders(partly_relabelled, "b", leaders, salt_by="_former_a")
        )
    components = _solve_locally(graph)
    for step_leaders in reversed(merges):
        components = _chained(step_leaders, components)
    return components.frame.withColumnRenamed("leader", "component")


def component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from 0 to `n_nodes - 1` to the smallest node in its component. Runs locally within a task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _solve_locally(graph: SizedTable) -> SizedTable:
    """Compute the `leader` of every `node` in a graph small enough for a single task."""

    def find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
            nodes, node_indices = np.unique(
                np.concatenate(edge_arrays), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes[component_roots(len(nodes), *node_indices.T)],
                }
            )

    ship_library()
    return store(
        graph.frame.repartition(1).mapInArrow(
            find_leaders, graph.frame.toDF("node", "leader").schema
        ),
        "leaders",
    )


def _normalise_edges(edges: DataFrame) -> SizedTable:
    return store(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _elect_leaders(graph: SizedTable, step: int) -> SizedTable:
    """Point each `node` at the lowest-priority node among itself and its neighbours. Two hops give its `leader`.

    Even steps use the raw id as the priority, which contracts a star centred on its smallest id in one step. Hashing
    a single integer is injective, so priorities never tie.
    """
    candidates = graph.frame.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    priority = xxhash64(lit(step), "candidate") if step & 1 else col("candidate")
    parents = candidates.groupBy("node").agg(
        min_by("candidate", priority).alias("leader")
    )
    parent_lookup = _prepare_lookup(
        SizedTable(parents, 2 * graph.n_rows, 2 * graph.n_bytes)
    )
    return _chained(parent_lookup, parent_lookup)


def _chained(first: SizedTable, second: SizedTable) -> SizedTable:
    """Compose two node-to-leader mappings, applying `first` and then `second`."""
    leaders = _replace_with_leaders(
        first.frame, "leader", second, salt_by="node"
    ).select("node", "leader")
    return _prepare_lookup(replace(first, frame=leaders))


def _prepare_lookup(table: SizedTable) -> SizedTable:
    """Materialize and measure the table, unless its size bound allows a broadcast and it is thus cheap to recompute."""
    return table if fits_broadcast(table) else store(table.frame, "leaders")


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: SizedTable, salt_by: str
) -> DataFrame:
    """Replace each node in `column` with its leader, if any. The original value is kept in `_former_<column>`."""
    original_col = f"_former_{column}"
    lookup = replace(leaders, frame=leaders.frame.toDF(original_col, "_leader"))
    joined = lookup_join(
        df.withColumnRenamed(column, original_col), lookup, [original_col], [salt_by]
    )
    return joined.withColumn(column, coalesce("_leader", original_col)).drop("_leader")
