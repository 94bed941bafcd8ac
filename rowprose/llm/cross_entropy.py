"""Similarity to a target corpus by cross-entropy difference (Moore and Lewis, 2010).

One bigram model is trained on the target documents and a background model on all documents. To keep them comparable,
they share a vocabulary and smoothing method (Dirichlet priors; MacKay and Peto, 1995), and background counts are scaled
to the target size. Scoring is leave-one-out: a document's own n-grams are excluded from both models, so target
documents have no advantage.

The counts grow with the corpus and are never collected. Documents are hash-partitioned into *blocks* of bounded size.
Each block counts its own n-grams, fetches their totals through `block_totals`, and then scores its documents.

The vocabulary contains every word that occurs at least twice, and is not collected either. The most frequent words are
dictionary-encoded as short *codes* and the rest are represented by hashes, which affects shuffle size but not scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, xxhash64

from rowprose.llm.arrays import run_start_mask
from rowprose.llm.block_totals import MAX_FAN_IN, BlockRouter
from rowprose.llm.documents import document_key
from rowprose.llm.tasks import (
    fields,
    flatten_lists,
    map_texts,
    iter_slices,
    encode_utf8,
)
from rowprose.llm.text import odd_factors, word_hashes
from rowprose.operators.joins import lookup_join
from rowprose.workspace import materialize, ship_library, store

MAX_CODES = 4_000_000
BLOCK_WORDS = 750_000

_MODELS = ("target", "background")
_END, _UNKNOWN = 1, 2
# Set on every word and bigram hash so that hashes never collide with codes.
_SIGN_BIT = np.int64(-(2**63))
_COUNT_BATCH_BYTES = 16 * 1024 * 1024
_WORD_PRIOR = 0.5


def score_cross_entropy(
    docs: DataFrame,
    target_ids: DataFrame,
    context_prior: float = 500.0,
    max_codes: int = MAX_CODES,
    block_words: int = BLOCK_WORDS,
    max_fan_in: int = MAX_FAN_IN,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `target_loss`, `background_loss` and their difference, `score`, for each document.

    Losses are in nats per token. A lower `score` means greater similarity to the documents in `target_ids`. The tokens
    are a document's ASCII-lowercased words plus an end token. Words that occur only once in the corpus are counted and
    scored as a single unknown token. `context_prior` is the weight of the unigram distribution, in pseudo-counts, when
    smoothing a context's bigram counts. `max_codes` caps the number of broadcast words, `block_words` is the
    approximate number of words per block, and `max_fan_in` caps each task's fan-in. These three do not affect scores.

    Null or empty text is scored on its end token alone. Each text is scored by one task, without truncation. Duplicate
    rows are all counted and returned; duplicate target ids count once, and a null id never matches the target. Extra
    columns are ignored. If there are no target documents, every score is zero. Empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    word_counts = _aggregate_word_counts(docs)
    n_words, n_vocab_words = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 1)"
    ).first()
    n_blocks = max(
        math.ceil((n_words + docs.count()) / block_words), sc.defaultParallelism
    )
    router = BlockRouter.among(n_blocks, _MODELS, max_fan_in)
    vocab_size = n_vocab_words + len((_END, _UNKNOWN))
    broadcast_word_index = sc.broadcast(
        _collect_frequent_words(word_counts, n_words // (max_codes + 1))
    )

    def tokenize(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = word_hashes(text.lower())
        codes = broadcast_word_index.value.get_indexer(hashes) + 1 + _UNKNOWN
        return np.append(codes, _END).astype(np.int32), hashes[codes == _UNKNOWN].view(
            np.int64
        )

    def build_requests(rows: pa.Table) -> pa.Table:
        return _Block.of(rows, router).requests()

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block.of(rows, router).losses(responses, vocab_size, context_prior)

    tokens = fields(
        map_texts(tokenize, "tokens array<int>, uncoded_words array<bigint>")
    )
    tokenized = docs.select(
        col("doc_id").cast("bigint"),
        pmod(_block_hash(), lit(n_blocks)).alias("block"),
        tokens,
    )
    targets = store(
        target_ids.select("doc_id", lit(True).alias("in_target")).distinct(),
        "target-ids",
    )
    flagged_docs = lookup_join(tokenized, targets, ["doc_id"], salt_by=()).fillna(
        False, "in_target"
    )
    singletons_by_block = word_counts.where("n = 1").groupBy(
        pmod("owner", lit(n_blocks)).alias("block")
    )
    blocks = flagged_docs.unionByName(
        singletons_by_block.agg(collect_list("word").alias("lone_words")),
        allowMissingColumns=True,
    )
    responses = router.answers(
        blocks.groupBy("block").applyInArrow(build_requests, router.request_schema)
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    scored = cogrouped.applyInArrow(
        score_block,
        "doc_id bigint, n_words bigint, target_loss double, background_loss double",
    )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


def _block_hash() -> Column:
    """Return the hash used to assign a document to a block."""
    return xxhash64(document_key())


def _aggregate_word_counts(docs: DataFrame) -> DataFrame:
    """Return each hashed `word`, its count `n` and, for singletons, the `owner` hash that routes it to its block."""
    ship_library()
    texts = docs.select(encode_utf8("text").alias("text"), _block_hash().alias("owner"))
    partial_counts = texts.mapInArrow(
        _count_words, "word bigint, n bigint, owner bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.max("owner").alias("owner")
        ),
        "word-counts",
    )


def _collect_frequent_words(word_counts: DataFrame, count_threshold: int) -> pd.Index:
    """Collect the hashes of vocabulary words that occur more than `count_threshold` times, most frequent first."""
    frequent_words = (
        word_counts.where(col("n") > max(count_threshold, 1))
        .select("word", "n")
        .toArrow()
    )
    return pd.Index(
        frequent_words.sort_by([("n", "descending"), ("word", "ascending")])["word"]
        .to_numpy()
        .view(np.uint64)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, doc_owners = batch["text"], batch["owner"].to_numpy()
        for row_slice in iter_slices(texts, _COUNT_BATCH_BYTES):
            hashes = [word_hashes(text.as_py().lower()) for text in texts[row_slice]]
            word_indices, distinct_words = pd.factorize(
                np.concatenate(hashes).view(np.int64)
            )
            counts = np.bincount(word_indices)
            word_owners = np.zeros(len(distinct_words), np.int64)
            word_owners[word_indices] = doc_owners[row_slice].repeat(
                [len(words) for words in hashes]
            )
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "n": counts,
                    "owner": pa.array(word_owners, mask=counts > 1),
                }
            )


@dataclass(frozen=True)
class _Block:
    """The documents in one block. Its n-grams are listed in a deterministic order, independent of row order."""

    documents: pa.Table
    lone_words: np.ndarray
    routes: BlockRouter

    @classmethod
    def of(cls, rows: pa.Table, router: BlockRouter) -> _Block:
        """Build a block from its document rows and one extra row that lists their corpus-wide singleton words."""
        return cls(
            rows.filter(rows["tokens"].is_valid()),
            flatten_lists(rows["lone_words"])[0],
            router,
        )

    def requests(self) -> pa.Table:
        """Build aggregation requests from the block's distinct n-grams and their local counts."""
        ngrams = self._distinct
        counts = {model: np.zeros(len(ngrams), np.int64) for model in _MODELS}
        for keys in self._ngrams_by_order():
            ngram_indices = ngrams.get_indexer(keys)
            counts["target"] += np.bincount(
                ngram_indices[self._in_target], minlength=len(ngrams)
            )
            counts["background"] += np.bincount(ngram_indices, minlength=len(ngrams))
        return self.routes.requests(
            self.documents["block"][0].as_py(), ngrams.to_numpy(), counts
        )

    def losses(
        self, responses: pa.Table, vocab_size: int, context_prior: float
    ) -> pa.Table:
        """Compute each document's mean loss under both models from the responses to `requests`."""
        _, doc_indices = self._tokens
        n_tokens = np.bincount(doc_indices)
        ngram_indices = [
            self._distinct.get_indexer(keys) for keys in self._ngrams_by_order()
        ]
        in_doc_counts = [
            _count_occurrences(doc_indices << 32 | indices) for indices in ngram_indices
        ]
        totals = self.routes.totals(self._distinct.to_numpy(), responses)
        corpus_sizes = {
            model: counts[ngram_indices[0][0]] for model, counts in totals.items()
        }
        result = {"doc_id": self.documents["doc_id"], "n_words": n_tokens - 1}
        for model, in_model in zip(_MODELS, (self._in_target, True), strict=True):
            scale = corpus_sizes["target"] / max(corpus_sizes[model], 1)
            corpus_size, unigram_counts, bigram_counts = (
                scale * (totals[model][indices] - in_model * held_out)
                for indices, held_out in zip(ngram_indices, in_doc_counts, strict=True)
            )
            unigram_probs = (unigram_counts + _WORD_PRIOR) / (
                corpus_size + _WORD_PRIOR * vocab_size
            )
            bigram_probs = (bigram_counts + context_prior * unigram_probs) / (
                unigram_counts[self._previous] + context_prior
            )
            result[f"{model}_loss"] = (
                np.bincount(doc_indices, -np.log(bigram_probs)) / n_tokens
            )
        return pa.table(result)

    @cached_property
    def _tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Each token's code (or hash, if it has no code) and the row index of its document."""
        codes, doc_indices = flatten_lists(self.documents["tokens"])
        uncoded_words, _ = flatten_lists(self.documents["uncoded_words"])
        tokens = codes.astype(np.int64)
        tokens[codes == _UNKNOWN] = np.where(
            pd.Index(uncoded_words).isin(self.lone_words),
            _UNKNOWN,
            uncoded_words | _SIGN_BIT,
        )
        return tokens, doc_indices

    @cached_property
    def _in_target(self) -> np.ndarray:
        return self.documents["in_target"].to_numpy()[self._tokens[1]]

    @cached_property
    def _previous(self) -> np.ndarray:
        """The index of each token's context token. A document's end token is also the context of its first token."""
        tokens, doc_indices = self._tokens
        context_indices = np.arange(len(tokens)) - 1
        context_indices[run_start_mask(doc_indices)] = np.flatnonzero(tokens == _END)
        return context_indices

    def _ngrams_by_order(self) -> Iterator[np.ndarray]:
        """Yield the n-grams of order 0, 1 and 2 ending at each token. The order-0 count is a model's token total."""
        tokens, _ = self._tokens
        yield np.zeros_like(tokens)
        yield tokens
        yield _pair_keys(tokens[self._previous], tokens)

    @cached_property
    def _distinct(self) -> pd.Index:
        ngrams = np.sort(np.concatenate(list(self._ngrams_by_order())))
        return pd.Index(ngrams[run_start_mask(ngrams)])


def _pair_keys(prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Build bigram keys by bit-packing the two codes, or by hashing if either word has no code."""
    keys = prev_tokens << 32 | tokens
    uncoded_indices = np.flatnonzero((prev_tokens | tokens) < 0)
    first_factor, second_factor = odd_factors(2).view(np.int64)
    keys[uncoded_indices] = (
        prev_tokens[uncoded_indices] * first_factor
        + tokens[uncoded_indices] * second_factor
        | _SIGN_BIT
    )
    return keys


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    codes, _ = pd.factorize(values)
    return np.bincount(codes).astype(np.int32)[codes]
