"""Per-task scan of a vector index's inverted lists using adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the squared distance over the first d of D dimensions is approximately d / D of the full
squared distance. Each list stores its rotated vectors in *column blocks*: the first dimensions of all vectors, then the
next, and so on. After each block, a test checks whether a candidate can still be closer than the query's k-th best
match. Candidates that fail are pruned without reading their remaining blocks. The few that pass every test are scored
exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowprose.llm.arrays import run_start_indices

BLOCK_WIDTH = 16

# Allows for float32 rounding error, so that candidates tied with the k-th best are always scored.
_ROUNDING_TOLERANCE = 1e-5
_CANDIDATES_PER_BATCH = 256
_VALUES_PER_BATCH = 2**22


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: row-aligned `ids` and `originals`, and rotated unit vectors as `blocks[block, row, dimension]`."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray


def as_matrix(
    values: pa.Array | pa.ChunkedArray | np.ndarray, dimension: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two to prevent overflow when squaring. This does not affect cosine similarity.
    """
    flat = (
        values if isinstance(values, np.ndarray) else pc.list_flatten(values).to_numpy()
    )
    matrix = flat.astype(np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random rotation matrix whose output dimension is padded to a multiple of `BLOCK_WIDTH`."""
    padded_dimension = math.ceil(dimension / BLOCK_WIDTH) * BLOCK_WIDTH
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dimension, dimension))
    ).Q.T


def column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    rotated = (unit(vectors) @ rotation).astype(np.float32)
    return np.stack(np.split(rotated, rotation.shape[1] // BLOCK_WIDTH, axis=1))


class TopKScan:
    """Running top-`k` candidates for each query in a batch, subject to the per-query lower bounds in `min_scores`.

    After d dimensions, a candidate is pruned if its estimated distance exceeds the query's search radius by a factor of
    `1 + tolerance / sqrt(d)`. The probability of pruning a true neighbor decays like `exp(-tolerance ** 2)`.
    """

    def __init__(
        self, queries: Vectors, min_scores: np.ndarray, k: int, tolerance: float
    ) -> None:
        self.queries = queries
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.is_own = np.zeros((len(min_scores), k), bool)
        self.n_blocks_read = 0
        self._squared_radii = 2 - 2 * min_scores
        dims_scanned = BLOCK_WIDTH * np.arange(1, len(queries.blocks) + 1)
        self._allowances = np.minimum(
            dims_scanned
            / dims_scanned[-1]
            * (1 + tolerance / np.sqrt(dims_scanned)) ** 2,
            1,
        )

    def visit(self, query_indices: np.ndarray, candidates: Vectors) -> None:
        """Scan one inverted list for the queries at `query_indices`, tightening their search radii after each batch."""
        batch_size = int(
            np.clip(
                _VALUES_PER_BATCH // self.queries.originals[query_indices].size,
                1,
                _CANDIDATES_PER_BATCH,
            )
        )
        for start in range(0, len(candidates.ids), batch_size):
            rows, columns = self._survivors(
                query_indices, candidates.blocks[:, start : start + batch_size]
            )
            ids = candidates.ids[start + columns]
            left = self.queries.originals[rows]
            right = candidates.originals[start + columns]
            cosines = (left * right).sum(axis=1) / (
                np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            )
            self._admit(
                rows,
                ids,
                cosines,
                (self.queries.ids[rows] == ids) & (left == right).all(axis=1),
            )

    def best(self, query_nos: np.ndarray) -> pa.Table:
        """Return the current top-k matches as query-candidate pairs, in the schema used by `rowprose.llm.vectors`."""
        match_indices = rows, _ = np.nonzero(np.isfinite(self.scores))
        pairs = {
            "vec_id": self.ids[match_indices],
            "score": self.scores[match_indices],
            "is_own": self.is_own[match_indices],
        }
        return pa.table(
            {"query_no": query_nos[rows], "query_id": self.queries.ids[rows], **pairs}
        )

    def _survivors(
        self, query_indices: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the unpruned pairs. Only the first block is read for every pair."""
        left = self.queries.blocks[0, query_indices]
        right = blocks[0]
        distances = (
            np.add.outer(_squared_norms(left), _squared_norms(right))
            - 2 * left @ right.T
        )
        self.n_blocks_read += distances.size
        rows, columns = np.nonzero(distances <= self._limits(query_indices, 0)[:, None])
        rows, distances = query_indices[rows], distances[rows, columns]
        for block in range(1, len(blocks)):
            self.n_blocks_read += len(rows)
            distances += _squared_norms(
                self.queries.blocks[block].take(rows, axis=0)
                - blocks[block].take(columns, axis=0)
            )
            within_limit = distances <= self._limits(rows, block)
            rows = rows[within_limit]
            columns = columns[within_limit]
            distances = distances[within_limit]
        return rows, columns

    def _limits(self, rows: np.ndarray, block: int) -> np.ndarray:
        return (
            self._squared_radii * self._allowances[block] + _ROUNDING_TOLERANCE
        ).take(rows)

    def _admit(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_self_match: np.ndarray,
    ) -> None:
        affected_rows = np.unique(rows)
        k = self.scores.shape[1]
        rows = np.append(affected_rows.repeat(k), rows)
        ids = np.append(self.ids[affected_rows], ids)
        scores = np.append(self.scores[affected_rows], scores)
        order = np.lexsort((ids, -scores, rows))
        top_k = order[np.arange(len(order)) - run_start_indices(rows[order]) < k]
        self.ids[affected_rows], self.scores[affected_rows] = ids[top_k].reshape(
            -1, k
        ), scores[top_k].reshape(-1, k)
        self.is_own[affected_rows] = np.append(
            self.is_own[affected_rows], is_self_match
        )[top_k].reshape(-1, k)
        self._squared_radii[affected_rows] = np.minimum(
            self._squared_radii[affected_rows], 2 - 2 * self.scores[affected_rows, -1]
        )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
