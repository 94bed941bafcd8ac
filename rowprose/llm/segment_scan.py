"""Exact top-k search of a candidate block for a query block, pruned by segment statistics (Hwang et al., 2012).

Split two vectors into segments. For a segment with n components, means m and m' and standard deviations s and s', the
squared distance is at least n (m - m')^2 + n (s - s')^2. The distance between the vectors' *statistics* is therefore a
lower bound on their true distance, and shorter segments give a tighter bound. Each pair is tested from coarsest to
finest, and pruned as soon as the bound shows that it cannot reach the query's *threshold*, its k-th best score.

Since 2 dot(x, y) = |x|^2 + |y|^2 - |x - y|^2, this also gives an upper bound on the inner product.

The standard deviation does not distinguish increasing from decreasing segments. Adding the same *shift* to all vectors
preserves distances but can make nearly all short segments decreasing, which tightens the bound (Hwang et al., 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rowprose.llm.arrays import run_start_indices

INNER_PRODUCT = "inner_product"
SQUARED_DISTANCE = "squared_distance"

_MIN_SEGMENT_LENGTH = 2
_SEGMENT_GROWTH = 4
# Relax bounds by this fraction of the squared norms, well above the rounding error, so that ties are never pruned.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 2**20
# A dense matrix product is cheaper than gathering individual pairs until only this fraction of pairs remains.
_SPARSE_FRACTION = 1 / 32
# Size the shift from this quantile of the differences within the shortest segments, so that it is robust to outliers.
_SHIFT_QUANTILE = 0.98


@dataclass(frozen=True)
class VectorBlock:
    """A block of equal-dimension vectors, stored as rows of `values`, with their `ids` and squared norms.

    `shifted_squares` and the statistics in `levels` are computed after shifting. Blocks that are compared with each
    other must use the same shift.
    """

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    shifted_squares: np.ndarray
    levels: tuple[np.ndarray, ...]

    @classmethod
    def of(
        cls, ids: np.ndarray, values: np.ndarray, shift: np.ndarray | float = 0.0
    ) -> VectorBlock:
        float_values = values.astype(np.float64)
        shifted = float_values + shift
        squared_norms = (
            _rowwise_dot(vectors, vectors) for vectors in (float_values, shifted)
        )
        return cls(ids, values, *squared_norms, tuple(segment_statistics(shifted)))

    def __getitem__(self, rows: slice) -> VectorBlock:
        columns = (
            column[rows]
            for column in (self.ids, self.values, self.squares, self.shifted_squares)
        )
        return VectorBlock(*columns, tuple(level[rows] for level in self.levels))


def compute_tightening_shift(values: np.ndarray) -> np.ndarray:
    """Return an alternating-sign shift that makes nearly every two-component segment of these vectors decreasing."""
    diffs = np.abs(np.subtract(values[:, :-1:2], values[:, 1::2], dtype=np.float64))
    magnitude = np.quantile(diffs, _SHIFT_QUANTILE) if diffs.size else 0.0
    return np.resize([magnitude / 2, -magnitude / 2], values.shape[1])


def segment_statistics(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each level's segment means and standard deviations, scaled by the square root of the segment size.

    Levels run from one segment per vector down to two components per segment.
    """
    n_dims = vectors.shape[1]
    width = _MIN_SEGMENT_LENGTH
    while width < n_dims:
        width *= _SEGMENT_GROWTH
    while n_dims and width >= _MIN_SEGMENT_LENGTH:
        starts = np.arange(0, n_dims, width)
        sizes = np.diff(starts, append=n_dims)
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        sum_sq_deviations = np.add.reduceat(
            (vectors - means.repeat(sizes, axis=1)) ** 2, starts, axis=1
        )
        yield np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_deviations)])
        width //= _SEGMENT_GROWTH


class TopKScanner:
    """Finds the top `k` matches by inner product or negated squared distance, breaking ties by smaller id.

    `n_scored` counts the pairs that were not pruned and were scored exactly.
    """

    def __init__(self, k: int, measure: str) -> None:
        self.k = k
        self.by_distance = measure == SQUARED_DISTANCE
        self.n_scored = 0

    def best(
        self, queries: VectorBlock, thresholds: np.ndarray, candidates: VectorBlock
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, candidate indices and scores for each query's top matches at or above its threshold.

        Scores have the same dtype as `thresholds`.
        """
        results = []
        for start in range(0, len(thresholds), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, columns, scores = self._best_of_few(
                queries[batch], thresholds[batch].copy(), candidates
            )
            results.append((rows + start, columns, scores))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _best_of_few(
        self, queries: VectorBlock, thresholds: np.ndarray, candidates: VectorBlock
    ) -> tuple[np.ndarray, ...]:
        """Find the top k for one query batch. Candidate batches start small, as thresholds only rise between them."""
        rows = np.zeros(0, int)
        columns = np.zeros(0, int)
        scores = thresholds[:0]
        start = 0
        while start < len(candidates.ids):
            batch = candidates[
                start : start + min(max(start, self.k), _CANDIDATE_BATCH_SIZE)
            ]
            new_rows, new_columns = self._survivors(queries, thresholds, batch)
            new_scores = self._exact(
                queries, batch, new_rows, new_columns, thresholds.dtype
            )
            if (eligible := new_scores >= thresholds[new_rows]).any():
                rows = np.append(rows, new_rows[eligible])
                columns = np.append(columns, new_columns[eligible] + start)
                scores = np.append(scores, new_scores[eligible])
                order = np.lexsort((candidates.ids[columns], -scores, rows))
                ranks = 1 + np.arange(len(order)) - run_start_indices(rows[order])
                kth_best = order[ranks == self.k]
                top_k = order[ranks <= self.k]
                thresholds[rows[kth_best]] = scores[kth_best]
                rows = rows[top_k]
                columns = columns[top_k]
                scores = scores[top_k]
            start += len(batch.ids)
        return rows, columns, scores

    def _survivors(
        self, queries: VectorBlock, thresholds: np.ndarray, candidates: VectorBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that the lower bound |x|^2 + |y|^2 - 2 dot(s(x), s(y)) does not prune at any level.

        Here x and y are the shifted vectors. The inequality is rearranged to isolate the dot product of the
        statistics s, so each level needs only one multiplication.
        """
        query_terms = (
            thresholds / 2 if self.by_distance else thresholds
        ) + self._handicaps(queries)
        min_products = np.add.outer(query_terms, self._handicaps(candidates))
        pruned = np.zeros(min_products.shape, bool)
        levels = zip(queries.levels, candidates.levels, strict=True)
        for left, right in levels:
            pruned |= left @ right.T < min_products
            if np.count_nonzero(pruned) >= (1 - _SPARSE_FRACTION) * pruned.size:
                break
        rows, columns = np.nonzero(~pruned)
        for left, right in levels:
            keep_mask = ~(
                _rowwise_dot(left[rows], right[columns]) < min_products[rows, columns]
            )
            rows = rows[keep_mask]
            columns = columns[keep_mask]
        return rows, columns

    def _handicaps(self, block: VectorBlock) -> np.ndarray:
        """Return each vector's contribution to the minimum dot product of statistics required to avoid pruning."""
        norm_terms = (
            block.shifted_squares
            if self.by_distance
            else block.shifted_squares - block.squares
        )
        return norm_terms / 2 - _ROUNDING_TOLERANCE * (
            block.shifted_squares + block.squares
        )

    def _exact(
        self,
        queries: VectorBlock,
        candidates: VectorBlock,
        rows: np.ndarray,
        columns: np.ndarray,
        dtype: np.dtype,
    ) -> np.ndarray:
        if dtype == np.int64:
            left = np.sqrt(queries.squares)[rows]
            right = np.sqrt(candidates.squares)[columns]
            if np.any(
                ((left + right) ** 2 if self.by_distance else left * right)
                >= (1 - _ROUNDING_TOLERANCE) * 2**63
            ):
                raise OverflowError(
                    "a score may not fit in 64 bits; scale the vectors down, or search them as doubles"
                )
        self.n_scored += len(rows)
        scores = np.zeros(len(rows), dtype)
        batch_size = _VALUES_PER_BATCH // (queries.values.shape[1] + 1) + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            left = queries.values.take(rows[batch], axis=0)
            right = candidates.values.take(columns[batch], axis=0)
            if self.by_distance:
                left = right = np.subtract(left, right, dtype=dtype)
            scores[batch] = _rowwise_dot(left, right, dtype)
        return -scores if self.by_distance else scores


def _rowwise_dot(
    left: np.ndarray, right: np.ndarray, dtype: np.dtype | None = None
) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right, dtype=dtype)
