"""Test that BPE encoding matches tiktoken and that decoding round-trips to the original bytes."""

from __future__ import annotations

import random
import sys
from itertools import accumulate

import numpy as np
import pytest
import tiktoken

from rowprose.llm import bpe, queries, text
from rowprose.llm.merges import Vocabulary
from tests.helpers import assert_same_rows, frame, physical_plan
from tests.llm.corpus import documents, edge_case_documents

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def tricky_texts(n_texts):
    rng = random.Random(1)
    fragments = [
        *"''''stremvld   \n\t\xa0\x85\x1c\x00S1²é家🏠\u0301!.",
        "'ll",
        "'re",
        " the",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary()


@pytest.mark.parametrize(
    ("pattern", "kind"),
    [(r"\p{L}", text.LETTER), (r"\p{N}", text.NUMBER), (r"\s", text.SPACE)],
)
def test_character_classes_match_regex_for_all_code_points(pattern, kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    matched = bytes(
        build_tiktoken_encoding(SINGLE_BYTES, pattern).encode_ordinary(all_chars)
    )
    assert np.array_equal(
        np.flatnonzero(text.character_classes() == kind), text.code_points(matched)
    )


def test_ids_offsets_and_decoded_bytes_match_tiktoken(spark, vocabulary):
    long_pieces = [
        "a" * 30_001,
        " " * 5000 + "x",
        "家の" * 999,
        "=-" * 20,
        "=-" * 21,
        "9" * 4321,
    ]
    rows = [*enumerate(tricky_texts(5000) + long_pieces), *edge_case_documents(10**6)]
    reference_encoding = build_tiktoken_encoding(vocabulary.ranks)
    expected = []
    for doc_id, content, *_ in rows:
        ids = reference_encoding.encode_ordinary(content or "")
        offsets = tuple(
            accumulate(map(len, reference_encoding.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        packed_ids = np.array(ids, "<u4").tobytes()
        expected.append(
            (
                doc_id,
                len(ids),
                tuple(ids),
                offsets,
                packed_ids,
                (content or "").encode(),
            )
        )
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, list(bpe.OUTPUTS))
    actual = [
        (*row[:2], tuple(row.token_ids), tuple(row.token_offsets), *row[4:])
        for row in encoded_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_merges_respect_pretoken_boundaries_when_every_byte_pair_is_a_token(spark):
    texts = tricky_texts(20_000)
    distinct_bytes = sorted(set("".join(texts).encode()))
    pairs = random.Random(2).sample(
        [bytes([a, b]) for a in distinct_bytes for b in distinct_bytes],
        len(distinct_bytes) ** 2,
    )
    ranks = SINGLE_BYTES | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    encoded_df = bpe.encode(
        frame(spark, enumerate(texts), "doc_id int, text string"),
        Vocabulary(ranks),
        ["token_ids"],
    )
    assert sorted(encoded_df.collect()) == list(
        enumerate(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    )
    assert "Exchange" not in physical_plan(encoded_df)


def test_decodes_stored_ids_and_returns_null_for_unknown_ids(spark, vocabulary):
    valid_ids = build_tiktoken_encoding(vocabulary.ranks).encode_ordinary("a 🏠")
    cases = [
        (valid_ids, "a 🏠".encode()),
        ([], b""),
        (None, None),
        ([1, None], None),
        ([-1], None),
        ([10**6], None),
    ]
    df = frame(
        spark,
        [(ids, "replaced") for ids, _ in cases],
        "token_ids array<int>, decoded string",
    ).coalesce(1)
    assert bpe.decode(df, vocabulary).collect() == cases


def test_token_offsets_map_back_to_source_text(spark, vocabulary):
    docs_df = frame(spark, [(1, "Été in the house")], "doc_id int, text string")
    encoded_df = bpe.encode(docs_df, vocabulary).join(docs_df, "doc_id")
    last_two_tokens = bpe.token_span(
        "text", "token_offsets", encoded_df.n_tokens - 2, encoded_df.n_tokens
    )
    assert encoded_df.select(
        last_two_tokens, bpe.token_span("text", "token_offsets", 0, 0)
    ).first() == (b" the house", b"")


def test_empty_input_and_null_text_produce_no_tokens(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
    assert bpe.encode(documents(spark, [(1, None)]), vocabulary).collect() == [
        (1, 0, [], [])
    ]
