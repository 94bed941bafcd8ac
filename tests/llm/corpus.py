"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from tests.helpers import frame

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "document",
    "group",
    "label",
    "score",
    "fingerprint",
    "count",
    "stays",
    "spans",
    "block",
    "tokens",
    "epoch",
    "domain",
    "times",
    "n_tokens",
    "n_words",
    "content",
    "toxic",
    "host",
    "rule",
    "list_no",
    "cell",
    "_salt",
    "a.b",
    "length",
    "row_no",
    "query_no",
    "depth",
    "digest",
    "high",
    "node",
)


def prose(
    seed,
    n_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "zé",
        "vo",
        "shi",
        "an",
        "ep",
        "dor",
        "wu",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a multi-partition DataFrame from `(doc_id, text)` pairs or full rows, with `CLASHING_COLUMNS` added."""
    return with_clashing_columns(
        frame(spark, [(*row, "xx", "web")[:4] for row in rows], SCHEMA)
    )


def with_clashing_columns(df):
    return df.repartition(3).withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def edge_case_documents(first_id):
    """Return rows with null, empty, blank and very long texts, nulls in other columns, and duplicate rows and ids."""
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "xx", None),
        (first_id + 2, " \t\n\x0b\x0c\r", None, "web"),
        (first_id + 3, prose("long", 250_000), "xx", "web"),
        (first_id + 4, "Été\xa0ÉTÉ 🏠\x00 a\x1cb 12", "xx", "web"),
        *[(first_id + 5, prose("twice", 60), "xx", "web")] * 2,
        (first_id + 5, prose("same id", 60), "xx", "web"),
        (None, prose("no id", 60), "xx", "web"),
    ]
