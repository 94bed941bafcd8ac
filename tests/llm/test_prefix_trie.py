"""Test the prefix trie against a pure-Python reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from rowprose.llm import prefix_trie, tree_contraction
from tests.helpers import assert_same_rows, frame, list_scratch_tables
from tests.llm.corpus import prose, with_clashing_columns


def turn_table(spark, rows):
    return with_clashing_columns(
        frame(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def reference_trie(conversations):
    """Yield the expected `with_end_digests` rows for a mapping of conversation IDs to `(role, text)` lists."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_words = {
        path: len(path[-1][1].encode().split()) if path else 0 for path in ids_by_prefix
    }
    n_leaves, n_saved_words = Counter(), Counter()
    for path, ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            n_leaves[path[:depth]] += not n_children[path]
            n_saved_words[path[:depth]] += (len(ids) - 1) * n_words[path]
    for path, ids in ids_by_prefix.items():
        end_hash = hashlib.sha256(
            ",".join(str(n) for n in ids if len(conversations[n]) == len(path)).encode()
        )
        parent = ids_by_prefix[path[:-1]][0] if path else None
        totals = (
            n_leaves[path],
            n_saved_words[path],
            n_words[path],
            end_hash.hexdigest(),
        )
        yield ids[0], len(path), parent, len(ids), n_children[path], *totals


def test_computes_subtree_totals_in_few_rounds_across_tree_shapes(spark, monkeypatch):
    rng, parents = random.Random(1), []
    parent_fns = (
        lambda n: n - 1,
        lambda n: 0,
        lambda n: (n - 1) // 3 * 3 if n % 3 < 2 else n - 1,
        rng.randrange,
    )
    for get_parent in parent_fns:
        root = len(parents)
        parents += [None, *(root + get_parent(n) for n in range(1, 250))]
    weights = [[rng.randrange(-9, 2**40), 1] for _ in parents]
    depths = []
    totals = [list(pair) for pair in weights]
    n_children = Counter(parents)
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            totals[parent] = [
                parent_sum + child_sum
                for parent_sum, child_sum in zip(
                    totals[parent], totals[node], strict=True
                )
            ]
    rows = [
        (node, parent, depths[node], n_children[node], *weights[node])
        for node, parent in enumerate(parents)
    ]
    nodes_df = frame(
        spark,
        rows,
        "node bigint, parent bigint, depth int, n_children int, `a.b` bigint, size int",
    )
    rake_calls = []
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rake_calls.append(1) or original_rake(*args),
    )
    tables_before = list_scratch_tables(spark)
    result_df = tree_contraction.subtree_totals(nodes_df, ["a.b", "size"])
    assert_same_rows(
        result_df.collect(), [(node, *total) for node, total in enumerate(totals)]
    )
    assert len(rake_calls) < 25
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_trie_matches_reference_with_skewed_and_long_conversations(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "_STRETCH_BITS", 2)
    rng = random.Random(2)
    messages = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("Hi there", "Hi  there", "a\xa0b c\x0bd")
    ]
    conversations = {
        n * 7 - 900: rng.choices(messages, k=rng.randint(1, 5)) for n in range(400)
    }
    conversations |= {n * 2**9 + 5000: messages[:2] for n in range(300)} | {
        2**62: messages * 2,
        2**62 + 1: messages * 2 + messages[:1],
    }
    rows = [
        (n, turn**16 - 1, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    trie = prefix_trie.build_trie(turn_table(spark, rows))
    assert_same_rows(
        prefix_trie.with_end_digests(trie).collect(), reference_trie(conversations)
    )
    assert {row.member: row.depth for row in trie.ends.collect()} == {
        n: len(t) for n, t in conversations.items()
    }


def test_handles_nulls_duplicates_ties_long_texts_and_empty_conversations(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 0, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, None, None, ""),
        (3, 0, "user", f"{long_text}!"),
        (4, 0, "ab", "c"),
        (4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
    ]
    conversations = {
        1: [("", ""), ("user", long_text)],
        3: [("", ""), ("user", f"{long_text}!")],
        4: [("ab", "c")] * 2,
    }
    conversations |= {2: conversations[1], 5: [("a", "bc")], 0: [], 9: []}
    trie = prefix_trie.build_trie(
        turn_table(spark, rows), frame(spark, zip([0, 1, 9, 9, None]), "conv_id int")
    )
    assert_same_rows(
        prefix_trie.with_end_digests(trie).collect(), reference_trie(conversations)
    )
    trie_with_ties = prefix_trie.build_trie(
        turn_table(spark, [(n // 2, 0, "user", text) for n, text in enumerate("abba")])
    )
    assert sorted(trie_with_ties.ends.collect()) == [(0, 0, 2), (1, 0, 2)]


@pytest.mark.parametrize("ids", [[], [4, 2]])
def test_empty_turn_table_produces_at_most_a_root_node(spark, ids):
    trie = prefix_trie.build_trie(
        turn_table(spark, []), frame(spark, zip(ids), "conv_id bigint")
    )
    assert_same_rows(
        prefix_trie.with_end_digests(trie).collect(),
        reference_trie(dict.fromkeys(ids, [])),
    )
