"""Substring deduplication: remove paragraphs and passages that occur earlier in the corpus.

A *paragraph* is a line of at least `min_words` words. Paragraphs are matched by MinHash banding, verified by exact
Jaccard similarity and clustered by connected components (see `minhash`). The first paragraph of each cluster is kept.

Paragraph matching misses passages that are pasted into the middle of a paragraph or that span short lines. To catch
these, each sliding *window* of `min_words` words also gets a band: a single MinHash. Adjacent windows mostly share it,
so a text has about one per 16 words. Windows are duplicates if they match on both that band and a hash of all their
words, 64 bits each, and the first occurrence is kept. Each removed span records which method detected it.

Only *candidates*, the documents with a band collision of either kind, are processed further. First occurrences are
found by aggregation and their complement is removed, so the many copies of a passage are never joined or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from rowprose.functions.literals import quoted
from rowprose.llm.arrays import run_start_indices
from rowprose.llm.documents import document_key, with_document_key
from rowprose.llm.minhash import TILE_TEXTS, LshConfig, build_similarity_edges
from rowprose.llm.tasks import fields, map_texts, encode_utf8
from rowprose.llm.text import ngram_hashes, word_hashes, word_spans
from rowprose.operators.components import connected_components
from rowprose.operators.joins import likely_matches, sparse_lookup_join
from rowprose.workspace import SizedTable, materialize, scratch_scope, store

MIN_WORDS = 50

_SPANS_TYPE = "array<struct<start: int, end: int, origin: string>>"
_WORD_COUNT_COLUMNS = ("n_removed_words", "n_paragraph_words", "n_window_words")
_ORIGINS = {(True, False): "paragraph", (False, True): "window", (True, True): "both"}
_PARAGRAPHS_TYPE = "array<struct<number: int, content: bigint, size: int, buckets: array<bigint>, text: string>>"
# Shingle length for a window's MinHash, as a fraction of the window length. Longer shingles cause fewer chance
# collisions, while shorter ones are shared by more adjacent windows.
_WINDOW_SHINGLE_SHARE = 0.4


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    lsh_config: LshConfig | None = None,
    tile_texts: int = TILE_TEXTS,
    windows: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_removed_words` and `removed_spans` as UTF-8 byte offsets.

    A word is removed if its paragraph is similar to an earlier one, directly or transitively, or if it is in a window
    that occurs in an earlier document or earlier in the same document without overlap. Shorter duplicates are kept.
    Words are compared by 64-bit hash, ignoring spacing and ASCII case. Of the whitespace on either side of a removed
    span, the side with more line breaks is kept.

    `n_paragraph_words` and `n_window_words` count the words each method would remove on its own, and a span's `origin`
    is `paragraph`, `window` or `both`. If `windows` is false, only similar paragraphs are removed.

    Documents are ordered by id, nulls last, with ties broken by a hash of the text. Rows with the same id and text
    count as one document and get the same result. Null, empty and duplicate-free texts are returned unchanged, with no
    spans. Each text is read in full by one task, regardless of length. Other columns are ignored, and empty input
    produces no rows.
    """
    spans_df = _with_duplicate_spans(
        docs.select("doc_id", "text"),
        _PassageExtractor(min_words, lsh_config or LshConfig(), windows),
        tile_texts,
    )
    return spans_df.select(
        "row.doc_id",
        _remove_spans().alias("text"),
        *(coalesce(name, lit(0)).alias(name) for name in _WORD_COUNT_COLUMNS),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("removed_spans"),
    )


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    lsh_config: LshConfig | None = None,
    tile_texts: int = TILE_TEXTS,
    windows: bool = True,
) -> DataFrame:
    """Deduplicate `text` as in `find_duplicate_passages`, keep other columns, and drop rows that lose all words."""
    spans_df = _with_duplicate_spans(
        docs,
        _PassageExtractor(min_words, lsh_config or LshConfig(), windows),
        tile_texts,
    )
    columns = (
        _remove_spans() if name == "text" else col(f"row.{quoted(name)}")
        for name in docs.columns
    )
    return (
        spans_df.filter("n_kept_words IS DISTINCT FROM 0")
        .select(*columns)
        .toDF(*docs.columns)
    )


@dataclass(frozen=True)
class _PassageExtractor:
    """Wraps `_TextPassages` methods as column expressions."""

    min_words: int
    banding: LshConfig
    has_windows: bool

    def __post_init__(self) -> None:
        if self.min_words < self.banding.shingle_words:
            raise ValueError("min_words must be at least the length of a shingle")

    def __call__(
        self, method: Callable[..., Any], return_type: str, *arg_columns: str
    ) -> Column:
        def apply_method(text: bytes, *values: np.ndarray | None) -> Any:
            arrays = (np.zeros(0, int) if value is None else value for value in values)
            return method(
                _TextPassages(text, self.min_words, self.banding, self.has_windows),
                *arrays,
            )

        return map_texts(apply_method, return_type, "text", *arg_columns)


def _with_duplicate_spans(
    docs: DataFrame, extractor: _PassageExtractor, tile_texts: int
) -> DataFrame:
    """Return `with_document_key` plus `spans`, removed word counts and `n_kept_words`, all null for unchanged rows."""
    with scratch_scope(docs.sparkSession) as outer_scope:
        candidates = _find_candidates(docs, extractor)
        paragraphs = materialize(
            _first_paragraphs(candidates, extractor, tile_texts), "first-paragraphs"
        )
        windows = materialize(_first_windows(candidates, extractor), "first-windows")
        joined = candidates.join(paragraphs, "doc_no", "left").join(
            windows, "doc_no", "left"
        )
        return_type = ", ".join(
            [
                f"spans {_SPANS_TYPE}",
                *(f"{name} bigint" for name in (*_WORD_COUNT_COLUMNS, "n_kept_words")),
            ]
        )
        removals = extractor(
            _TextPassages.removals,
            return_type,
            "collisions",
            "first_paragraphs",
            "first_windows",
        )
        changed = joined.select("document", fields(removals)).filter(
            "n_removed_words > 0"
        )
        duplicates = outer_scope.store(changed.distinct(), "repeats")
    return sparse_lookup_join(
        with_document_key(docs), duplicates, ["document"], salt_by=()
    )


def _find_candidates(docs: DataFrame, extractor: _PassageExtractor) -> DataFrame:
    """Return each candidate's `document`, `text`, colliding band indices (`collisions`) and ordered `doc_no`."""
    texts = docs.select(document_key().alias("document"), "text")
    signatures = texts.select(
        "document", extractor(_TextPassages.bands, "array<bigint>").alias("bands")
    )
    with scratch_scope(docs.sparkSession) as outer_scope:
        collisions = _find_band_collisions(materialize(signatures, "bands"))
        return outer_scope.materialize(
            sparse_lookup_join(
                texts, collisions, ["document"], salt_by=(), how="inner"
            ),
            "suspects",
        )


def _find_band_collisions(signatures: DataFrame) -> SizedTable:
    bands = signatures.select("document", posexplode("bands").alias("place", "band"))
    duplicate_bands = store(
        bands.groupBy("band").count().filter("count > 1").select("band"),
        "repeated-bands",
    )
    # False positives are harmless: a unique band is later treated as a first occurrence, so nothing is removed.
    colliding = likely_matches(bands, duplicate_bands, ["document"])
    by_document = colliding.groupBy("document").agg(
        collect_set("place").alias("collisions")
    )
    return store(
        by_document.orderBy("document").withColumn(
            "doc_no", monotonically_increasing_id()
        ),
        "collisions",
    )


def _first_paragraphs(
    candidates: DataFrame, extractor: _PassageExtractor, tile_texts: int
) -> DataFrame:
    """Return, per `doc_no`, the indices of the colliding paragraphs that come first in their cluster."""
    colliding = inline(
        extractor(_TextPassages.colliding_paragraphs, _PARAGRAPHS_TYPE, "collisions")
    )
    by_content = candidates.select("doc_no", colliding).groupBy("content")
    shared_columns = (
        any_value(name).alias(name) for name in ("size", "buckets", "text")
    )
    first_copy = F.min(struct("doc_no", "number")).alias("first")
    paragraphs = materialize(
        by_content.agg(count("*").alias("n_copies"), first_copy, *shared_columns),
        "paragraphs",
    )
    clusters = connected_components(
        build_similarity_edges(paragraphs, extractor.banding, tile_texts)
    ).toDF("content", "cluster")
    clustered = paragraphs.join(clusters, "content", "left")
    first_occurrences = (
        clustered.groupBy(coalesce("cluster", "content"))
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return first_occurrences.groupBy("doc_no").agg(
        collect_list("number").alias("first_paragraphs")
    )


def _first_windows(candidates: DataFrame, extractor: _PassageExtractor) -> DataFrame:
    """Return, per `doc_no`, the start positions of the colliding windows that occur in no earlier document."""
    return_type = "band array<bigint>, content array<bigint>, start array<int>"
    windows = candidates.select(
        "doc_no",
        fields(extractor(_TextPassages.distinct_windows, return_type, "collisions")),
    )
    by_window = windows.select(
        "doc_no", inline(arrays_zip("band", "content", "start"))
    ).groupBy("band", "content")
    first_occurrences = by_window.agg(
        F.min("doc_no").alias("doc_no"), min_by("start", "doc_no").alias("start")
    )
    return first_occurrences.groupBy("doc_no").agg(
        collect_list("start").alias("first_windows")
    )


def _remove_spans() -> Column:
    """Return `row.text` with its `spans` removed. The text is sliced as bytes to avoid counting characters."""

    def strip_spans(content: Column) -> Column:
        starts = array_prepend("spans.end", 0)
        ends = array_append("spans.start", F.length(content))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substr(content, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "")

    return when(isnull("spans"), col("row.text")).otherwise(
        transform(array(encode_utf8("row.text")), strip_spans)[0]
    )


def _indices_to_mask(indices: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[indices] = True
    return mask


@dataclass(frozen=True)
class _TextPassages:
    """The paragraphs and windows of one text. `collisions` arguments are indices into its `bands`."""

    text: bytes
    min_words: int
    banding: LshConfig
    has_windows: bool

    def bands(self) -> np.ndarray:
        """Return each paragraph's LSH buckets, followed by the MinHash of each run of windows that share one."""
        buckets = [
            self.banding.buckets(self._words[start:stop])
            for start, stop in self._paragraphs
        ]
        return np.concatenate(
            [*buckets, self._window_minhashes[self._run_starts]]
        ).view(np.int64)

    def colliding_paragraphs(self, collisions: np.ndarray) -> list[tuple]:
        """Return the index, hash, distinct shingle count, colliding buckets and text of each colliding paragraph."""
        collision_mask = self._colliding_buckets(collisions)
        paragraphs = []
        for index in np.flatnonzero(collision_mask.any(axis=1)).tolist():
            start, stop = self._paragraphs[index]
            words = self._words[start:stop]
            text = self.text[self._spans[0][start] : self._spans[1][stop - 1]]
            buckets = self.banding.buckets(words)[collision_mask[index]].view(np.int64)
            content_hash = xxh3_64_intdigest(words.tobytes()) - 2**63
            paragraphs.append(
                (
                    index,
                    content_hash,
                    len(self.banding.shingle_set(words)),
                    buckets,
                    text,
                )
            )
        return paragraphs

    def distinct_windows(self, collisions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the band, content hash and first start position of each distinct colliding window."""
        starts, content_hashes = self._colliding_windows(collisions)
        unique_hashes, first_indices = np.unique(content_hashes, return_index=True)
        starts = starts[first_indices].astype(np.int32)
        return (
            self._window_minhashes[starts].view(np.int64),
            unique_hashes.view(np.int64),
            starts,
        )

    def removals(
        self,
        collisions: np.ndarray,
        first_paragraphs: np.ndarray,
        first_windows: np.ndarray,
    ) -> tuple:
        """Return the spans to remove (all collisions except first occurrences) and the removed and kept word counts."""
        is_duplicate_paragraph = self._colliding_buckets(collisions).any(axis=1)
        is_duplicate_paragraph[first_paragraphs] = False
        starts, content_hashes = self._colliding_windows(collisions)
        _, first_indices, inverse = np.unique(
            content_hashes, return_index=True, return_inverse=True
        )
        first_starts = starts[first_indices][inverse]
        is_first_document = _indices_to_mask(first_windows, len(self._words))[
            first_starts
        ]
        duplicate_starts = starts[
            ~is_first_document | (starts >= first_starts + self.min_words)
        ]
        by_paragraph = self._covered(self._paragraphs[is_duplicate_paragraph])
        by_window = self._covered(
            np.column_stack([duplicate_starts, duplicate_starts + self.min_words])
        )
        removed = by_paragraph | by_window
        spans = [
            (
                *self._byte_span(start, stop),
                _ORIGINS[by_paragraph[start:stop].any(), by_window[start:stop].any()],
            )
            for start, stop in np.flatnonzero(np.diff(removed, prepend=False))
            .reshape(-1, 2)
            .tolist()
        ]
        return (
            spans,
            removed.sum(),
            by_paragraph.sum(),
            by_window.sum(),
            len(self._words) - removed.sum(),
        )

    def _covered(self, ranges: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the ranges, with one extra entry after the last word."""
        start_counts, stop_counts = (
            np.bincount(bounds, minlength=len(self._words) + 1) for bounds in ranges.T
        )
        return np.cumsum(start_counts - stop_counts) > 0

    @cached_property
    def _words(self) -> np.ndarray:
        return word_hashes(self.text.lower())

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        return word_spans(self.text)

    @cached_property
    def _paragraphs(self) -> np.ndarray:
        """The half-open word range `[start, stop)` of each paragraph, one per row."""
        line_breaks = np.flatnonzero(
            np.frombuffer(b"\n%b\n" % self.text, np.uint8) == ord("\n")
        )
        boundaries = self._spans[0].searchsorted(line_breaks)
        return np.column_stack([boundaries[:-1], boundaries[1:]])[
            np.diff(boundaries) >= self.min_words
        ]

    @cached_property
    def _window_minhashes(self) -> np.ndarray:
        """The minimum shingle hash of each window, computed as a sliding minimum whose width doubles at each step."""
        shingle_words = max(round(self.min_words * _WINDOW_SHINGLE_SHARE), 1)
        words = self._words if self.has_windows else self._words[:0]
        minima = ngram_hashes(words, shingle_words)
        width = 1
        target_width = self.min_words - shingle_words + 1
        while step := min(width, target_width - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima

    @cached_property
    def _run_starts(self) -> np.ndarray:
        """Mask of windows that start a run. Long runs are split so periodic text, with a single MinHash, collides."""
        minhashes = self._window_minhashes
        return (
            np.arange(len(minhashes)) - run_start_indices(minhashes)
        ) % self.min_words == 0

    def _colliding_buckets(self, collisions: np.ndarray) -> np.ndarray:
        collision_mask = np.zeros((len(self._paragraphs), self.banding.shape[0]), bool)
        collision_mask.flat[collisions[collisions < collision_mask.size]] = True
        return collision_mask

    def _colliding_windows(
        self, collisions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_buckets = len(self._paragraphs) * self.banding.shape[0]
        collision_mask = _indices_to_mask(
            collisions, n_buckets + len(self._run_starts)
        )[n_buckets:]
        starts = np.flatnonzero(collision_mask[self._run_starts.cumsum() - 1])
        return starts, ngram_hashes(self._words, self.min_words)[starts]

    def _byte_span(self, start: int, stop: int) -> tuple[int, int]:
        starts, ends = self._spans
        if start == 0 or stop == len(starts):
            return (ends[start - 1] if start else 0), (
                starts[stop] if stop < len(starts) else len(self.text)
            )
        breaks_before, breaks_after = (
            self.text.count(b"\n", ends[word - 1], starts[word])
            for word in (start, stop)
        )
        return (
            (starts[start], starts[stop])
            if breaks_before >= breaks_after
            else (ends[start - 1], ends[stop - 1])
        )
