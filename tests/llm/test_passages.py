"""Test passage deduplication against a brute-force comparison of paragraphs and sliding windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rowprose.llm.minhash import LshConfig
from rowprose.llm.passages import find_duplicate_passages, remove_duplicate_passages
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, replace_random_words, edge_case_documents, prose
from tests.llm.test_simhash import reference_components


def reference_removals(texts, min_words=50):
    """Return the `(doc index, word position)` sets removed by near-duplicate paragraphs and exact window matches."""
    by_paragraph = set()
    by_window = set()
    first_seen = {}
    paragraphs = {}
    for doc_idx, text in enumerate(texts):
        words, start = tuple(text.encode().lower().split()), 0
        for pos in range(len(words) - min_words + 1):
            first_doc_idx, first_pos = first_seen.setdefault(
                words[pos : pos + min_words], (doc_idx, pos)
            )
            if first_doc_idx < doc_idx or first_pos + min_words <= pos:
                by_window.update(
                    (doc_idx, word_pos) for word_pos in range(pos, pos + min_words)
                )
        for length in (len(line.encode().split()) for line in text.split("\n")):
            if length >= min_words:
                shingles = {
                    words[pos : pos + 5] for pos in range(start, start + length - 4)
                }
                paragraphs[doc_idx, start, start + length] = shingles
            start += length
    items = paragraphs.items()
    similar_pairs = (
        (a, b)
        for a, x in items
        for b, y in items
        if a < b and 9 * len(x & y) >= 4 * (len(x) + len(y))
    )
    for (doc_idx, start, stop), cluster in reference_components(
        paragraphs, similar_pairs
    ).items():
        if (doc_idx, start, stop) != min(cluster):
            by_paragraph.update((doc_idx, word_pos) for word_pos in range(start, stop))
    return by_paragraph, by_window


def reference_kept_words(texts, windows=True):
    by_paragraph, by_window = reference_removals(texts)
    removed = by_paragraph | (by_window if windows else set())
    tokenized = (text.encode().split() for text in texts)
    return [
        [word for pos, word in enumerate(words) if (n, pos) not in removed]
        for n, words in enumerate(tokenized)
    ]


def assert_matches_reference(spark, texts, windows=True, **options):
    actual = sorted(
        find_duplicate_passages(
            documents(spark, enumerate(texts)), windows=windows, **options
        ).collect()
    )
    assert [row.text.encode().split() for row in actual] == reference_kept_words(
        texts, windows
    )
    by_paragraph, by_window = (
        Counter(doc_idx for doc_idx, _ in removed)
        for removed in reference_removals(texts)
    )
    for row, text in zip(actual, texts, strict=True):
        assert (
            sum(
                len(text.encode()[start:end].split())
                for start, end, _ in row.removed_spans
            )
            == row.n_removed_words
        )
        assert row.n_removed_words == len(text.split()) - len(row.text.split())
        assert (row.n_paragraph_words, row.n_window_words) == (
            by_paragraph[row[0]],
            windows * by_window[row[0]],
        )
    return actual


def test_lsh_uses_fewest_bands_that_meet_target_recall():
    for config in (
        LshConfig(),
        LshConfig(threshold=0.9),
        LshConfig(recall=0.9999, max_hashes=256),
    ):
        bands, rows = config.shape
        assert bands * rows <= config.max_hashes
        miss_probability = 1 - config.threshold**rows
        assert (
            miss_probability**bands
            <= 1 - config.recall
            < miss_probability ** (bands - 1)
        )


def test_removes_later_duplicates_and_preserves_remaining_text(spark):
    passage = prose("passage", 50)
    short = prose("short", 49)
    paragraph = prose("paragraph", 94)
    near_duplicate = " ".join(
        [
            *paragraph.split()[:30],
            "one",
            *paragraph.split()[31:60],
            "two",
            *paragraph.split()[61:],
        ]
    )
    cases = [
        (f"{prose(1, 40)} {passage} 1.\n{short}\n{paragraph}\n", None),
        (f"Été 🏠 {passage.replace('k', 'K')} after", "Été 🏠 after"),
        (f"line {passage.replace(' ', chr(10), 9)}\n\nnext", "line\n\nnext"),
        (f"Title\n{near_duplicate}\nEnd", "Title\nEnd"),
        (f" {passage} {prose(2, 20)}\n", f"{prose(2, 20)}\n"),
        (f"clean  text\n{short}\n\t", None),
        (f"{prose('own', 55)} again {prose('own', 55)} ", f"{prose('own', 55)} again"),
        ("tick tock " * 500, " ".join(["tick tock"] * 25)),
        (passage, ""),
    ]
    actual = assert_matches_reference(spark, [text for text, _ in cases])
    assert [row.text for row in actual] == [
        text if cleaned is None else cleaned for text, cleaned in cases
    ]
    origins = [span.origin for row in actual for span in row.removed_spans]
    assert origins == [
        "window",
        "window",
        "paragraph",
        "window",
        "window",
        "window",
        "both",
    ]


def test_paragraph_only_deduplication_matches_brute_force(spark):
    rng = random.Random(3)
    originals = [prose(n, 60 + 20 * n) for n in range(8)]
    lines = [
        replace_random_words(rng.choice(originals), rng.randrange(6), seed)
        for seed in range(120)
    ]
    texts = [
        "\n".join([f"title {n}", *lines[n::40], f"{prose(n, 40)} {originals[0]}"])
        for n in range(40)
    ]
    actual = assert_matches_reference(spark, texts, windows=False)
    assert {span.origin for row in actual for span in row.removed_spans} == {
        "paragraph"
    }
    assert reference_kept_words(texts, windows=False) != reference_kept_words(texts)


def test_finds_all_duplicates_in_skewed_lsh_buckets(spark, no_broadcasts):
    rng = random.Random(1)
    variants = [prose("hot", 70)]
    for seed in range(150):
        variants.append(
            replace_random_words(
                rng.choice(variants[:25]), rng.choice([1, 1, 2, 3]), seed
            )
        )
    texts = [
        f"doc{n}\n{paragraph}\nend{n}"
        for n, paragraph in enumerate(rng.sample(variants + variants[:1] * 70, 221))
    ]
    actual = assert_matches_reference(spark, texts, tile_texts=6)
    assert 20 < sum(row.n_removed_words == 0 for row in actual) < 100


def test_false_positive_band_matches_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr("rowprose.llm.passages.likely_matches", lambda bands, *_: bands)
    actual = assert_matches_reference(
        spark, [*(f"{prose(n, 70)}\n{prose(n * 2, 90)}" for n in "123"), prose("1", 70)]
    )
    assert [row.n_removed_words for row in actual] == [0, 0, 0, 70]


def test_preserves_edge_case_rows_and_drops_only_fully_duplicated_documents(spark):
    rows = edge_case_documents(-(2**62))
    duplicates = [(7, rows[3][1], "xx", "web"), (None, rows[5][1], "xx", "web")]
    deduped_df = remove_duplicate_passages(documents(spark, rows + duplicates))
    assert deduped_df.dtypes == documents(spark, rows).dtypes
    assert_same_rows(deduped_df.collect(), documents(spark, rows).collect())


def test_handles_empty_input_and_rejects_invalid_min_words(spark):
    assert find_duplicate_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="shingle"):
        find_duplicate_passages(documents(spark, []), min_words=3)
