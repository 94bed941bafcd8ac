"""Test token alignment against a pure-Python reference that runs both tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowprose.llm import alignment, queries
from rowprose.llm.merges import Vocabulary
from rowprose.llm.tokenizer_pair import AlignedTexts, TokenizerPair, WordCache
from rowprose.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, prose

TEXT_FRAGMENTS = [
    *"ab1 .'\n\r\t\xa0\x85\x1c\u180e\u2003\u3000éàß語🏠\x00\ufffd",
    *("  ", " ", "'s", " the", "<s>", "<|endoftext|>", "<0x41>"),
]


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    a_tokens = {
        rank: token
        for token, rank in Vocabulary.read(
            tokenizer_dir / "byte_bpe_50k.tiktoken"
        ).ranks.items()
    }
    return (
        a_tokenizer,
        a_tokens,
        SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model")),
    )


def reference_alignment(text):
    """Return a text's alignment groups as `(ids of A, ids of B)` and its links as `(id of A, id of B)`."""
    a_tokenizer, a_tokens, b_tokenizer = libraries()
    if not text:
        return [], []
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    pieces = zip(b_ids, b_tokenizer.id_to_piece(b_ids), strict=True)
    a_bytes = [a_tokens[a_id] for a_id in a_ids]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    byte_to_a, byte_to_b = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    boundaries = sorted(
        {0} | set(accumulate(map(len, a_bytes))) & set(accumulate(map(len, b_bytes)))
    )
    groups = [
        (
            a_ids[byte_to_a[start] : byte_to_a[end - 1] + 1],
            b_ids[byte_to_b[start] : byte_to_b[end - 1] + 1],
        )
        for start, end in pairwise(boundaries)
    ]
    return groups, [
        (a_ids[a_index], b_ids[b_index])
        for a_index, b_index in set(zip(byte_to_a, byte_to_b, strict=True))
    ]


def reference_scores(texts):
    """Return each text's sizes, notation, `n_best` and `count_sum`, along with the rows of the link count table."""
    alignments = [reference_alignment(text) for text in texts]
    counts = Counter(link for _, links in alignments for link in set(links))
    max_counts = defaultdict(int)
    scores = []
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    for groups, links in alignments:
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        notation = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        scores.append((*sizes, notation, n_best, sum(counts[link] for link in links)))
    return scores, [(*link, n, n == max_counts[link[0]]) for link, n in counts.items()]


def random_texts(n_texts):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def pair():
    return queries.tokenizer_pair()


def test_per_word_tokenization_matches_whole_text_tokenization(pair):
    texts = [*random_texts(6000), "a▁b c", " " * 5000, "x" * 20_000, "end "]
    actual = (
        AlignedTexts(pa.array([text.encode() for text in texts]), pair)
        .groups()
        .to_pylist()
    )
    assert [[tuple(group.values()) for group in groups] for groups in actual] == [
        reference_alignment(t)[0] for t in texts
    ]


def test_one_to_one_groups_take_the_fast_path(pair):
    batch = AlignedTexts(pa.array([b"the cat, the dog\n"]), pair)
    assert sorted(link["times"] for link in batch.twin_links()[0].as_py()) == [
        1,
        1,
        1,
        1,
        2,
    ]
    assert batch.other_links().to_pylist() == [[]]


def test_counts_and_scores_match_reference_with_edge_cases_and_skew(
    spark, pair, no_broadcasts
):
    repeated_char_texts = ["x" + char * n for char in "=-.a " for n in range(1, 40)]
    texts = [
        *random_texts(200),
        *repeated_char_texts,
        *[prose(1, 30)] * 200,
        "no ▁ tokens",
    ]
    rows = [*enumerate(texts), *edge_case_documents(1000)]
    output_columns = [*alignment.SIZE_COLUMNS, "notation", *alignment.LINK_COLUMNS]
    aligned_df = materialize(
        alignment.align(documents(spark, rows), pair, output_columns), "test"
    )
    counts = alignment.count_links(aligned_df, pair)
    scores, expected_counts = reference_scores([row[1] for row in rows])
    expected_scores = [
        (row[0], *score) for row, score in zip(rows, scores, strict=True)
    ]
    assert_same_rows(
        alignment.score_links(aligned_df, counts).collect(), expected_scores
    )
    assert_same_rows(counts.table().collect(), expected_counts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_tokens_has_no_links(spark, pair, rows):
    aligned_df = materialize(
        alignment.align(
            documents(spark, rows), pair, ["groups", *alignment.LINK_COLUMNS]
        ),
        "test",
    )
    counts = alignment.count_links(aligned_df, pair)
    assert counts.table().collect() == []
    assert sorted(alignment.score_links(aligned_df, counts).collect()) == [
        (doc_id, [], 0, 0) for doc_id, _ in rows
    ]


def test_rejects_non_byte_level_tokenizer():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.read(
            tokenizer_dir / "word_bpe_49k.json", tokenizer_dir / "piece_bpe_32k.model"
        )


def test_word_cache_reuses_recent_words_and_evicts_older_ones(pair):
    word_cache = WordCache(n_bytes=9)
    encode_calls = []

    def encode_spy(words):
        encode_calls.append(b"".join(words.to_pylist()).decode())
        return pair.encode(words)

    for text in (
        "aa bb",
        "cc aa",
        "",
        "dd cc",
        "bb aa dd",
        "far-too-long ▁",
        "far-too-long",
    ):
        words = pa.array([f" {word}".encode() for word in text.split()], pa.binary())
        assert word_cache.recall(words, encode_spy) == pair.encode(words)
    assert encode_calls == [
        " aa bb",
        " cc",
        "",
        " dd",
        " bb",
        " far-too-long ▁",
        " far-too-long",
    ]
