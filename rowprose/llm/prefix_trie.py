"""Build a prefix trie of conversations to find shared prefixes and the tokens that prefix sharing can save.

Each distinct prefix of turns is a *node*, and the conversations that start with it are its *members*. A trainer or
cache that processes each node once, instead of once per member, saves the node's words for all but one member.

No text is shuffled. Each turn is reduced to a digest, which is hashed with its depth to 128 bits, and a node's key is
the XOR of these hashes along its path. XOR is associative, so a conversation of any length can be aggregated in chunks
across many tasks. Subtree totals are computed by `tree_contraction` in a logarithmic number of rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    substring,
    unhex,
    xxhash64,
)

from rowprose.llm.tasks import encode_utf8
from rowprose.llm.tree_contraction import subtree_totals
from rowprose.operators.joins import lookup_join
from rowprose.operators.ranking import rank_by_id
from rowprose.workspace import (
    SizedTable,
    materialize,
    scratch_scope,
    ship_library,
    store,
)

_KEY = ["high", "low"]
_PARENT_KEY = ["parent_high", "parent_low"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A task aggregates at most 2**16 turns of one conversation, and collects at most 2**10 members of one node.
_STRETCH_BITS = 16
_RUN_BITS = 10
_DIGEST_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Trie:
    """Two materialized tables. Both identify a node by `conv_id` (its smallest member id) and its `depth` in turns.

    Attributes:
        nodes: One row per node, with `parent_conv_id` (null for the root), `n_convs` (member count), `n_children` and
            `n_words` (word count of its last turn). Totals over its subtree, including the node itself, are `n_leaves`
            (leaf count) and `saved_tokens` (the sum of (`n_convs` - 1) * `n_words`).
        ends: One row per conversation, with its id as `member` and its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """Build a trie from `conv_id`, `turn`, `role` and `text`. The root has depth 0, no text and every conversation.

    Turns are ordered by `turn`, nulls first, with ties broken by a digest of role and text. Two turns are equal if
    their full role and text match, regardless of length, with null treated as empty. Duplicate rows count as separate
    turns. Rows with a null `conv_id` and any other columns are ignored.

    `conv_ids` can supply additional conversations; those without turns end at the root. If there are no conversations,
    there is no root and both tables are empty.
    """
    with scratch_scope(turns.sparkSession) as outer_scope:
        turn_hashes = materialize(_steps(turns), "trie-steps")
        terminal_keys = materialize(
            _find_terminal_keys(turn_hashes, conv_ids), "trie-paths"
        )
        nodes = store(_distinct_prefixes(turn_hashes, terminal_keys), "trie-prefixes")
        linked = materialize(_link_parents(nodes), "trie-links")
        weights = {
            "n_leaves": "bigint(n_children = 0)",
            "saved_tokens": "(n_convs - 1) * n_words",
        }
        totals = subtree_totals(
            linked.withColumns({name: expr(sql) for name, sql in weights.items()}),
            list(weights),
        )
        columns = (
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *weights,
            "n_words",
        )
        node_lookup = replace(
            nodes, frame=nodes.frame.select(*_KEY, "conv_id", "depth")
        )
        terminal_nodes = lookup_join(
            terminal_keys.withColumnRenamed("conv_id", "member"),
            node_lookup,
            _KEY,
            ["member"],
            "inner",
        )
        return Trie(
            outer_scope.materialize(
                linked.join(totals, "node").select(*columns), "trie-nodes"
            ),
            outer_scope.materialize(
                terminal_nodes.select("member", "conv_id", "depth"), "trie-ends"
            ),
        )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add `ends_sha256` to `nodes`: the SHA-256 of the ascending, comma-separated ids of conversations ending there.

    The ids are sorted and serialized in short runs across many tasks. SHA-256 must consume a node's runs sequentially,
    so they are streamed through it rather than held in memory together.
    """
    ids = array_join(
        sort_array(collect_list("member")).cast("array<string>"), ","
    ).cast("binary")
    runs = trie.ends.groupBy(
        "conv_id", "depth", shiftright("member", _RUN_BITS).alias("run")
    ).agg(ids.alias("ids"))
    sorted_runs = (
        runs.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "run")
        .drop("run")
    )
    ship_library()
    digests = sorted_runs.mapInArrow(
        _digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def number_turns(turns: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Add `depth`, each turn's 1-based position in its conversation, ordered by `turn` (nulls first), then `ties`."""
    return rank_by_id(turns, ["conv_id"], "turn", "depth", ties)


def _steps(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `depth`, `n_words` and the hash it contributes to its path key."""
    role = encode_utf8("role")
    payload = concat(
        concat(length(role), lit(":")).cast("binary"), role, encode_utf8("text")
    )
    digests = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        "turn",
        unhex(substring(sha2(payload, 256), 1, 32)).alias("digest"),
        regexp_count(encode_utf8("text").cast("string"), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words"),
    )
    hash_columns = (xxhash64(lit(name), "depth", "digest").alias(name) for name in _KEY)
    numbered = number_turns(materialize(digests, "turn-digests"), ["digest"])
    return numbered.select("conv_id", "depth", "n_words", *hash_columns)


def _find_terminal_keys(
    turn_hashes: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    """Return each conversation with the key of its terminal node. The root's key is zero."""
    paths = turn_hashes.select("conv_id", *_KEY)
    if conv_ids is not None:
        paths = paths.union(
            conv_ids.filter(isnotnull("conv_id")).selectExpr(
                "bigint(conv_id)", "0L", "0L"
            )
        )
    return paths.groupBy("conv_id").agg(*(bit_xor(name).alias(name) for name in _KEY))


def _distinct_prefixes(turn_hashes: DataFrame, terminal_keys: DataFrame) -> DataFrame:
    """Return each node's key, parent key, surrogate id (`node`), `conv_id`, `depth`, `n_words` and `n_convs`."""
    turn_hashes = turn_hashes.withColumn("stretch", shiftright("depth", _STRETCH_BITS))
    chunks = turn_hashes.groupBy("conv_id", "stretch").agg(
        *(bit_xor(name).alias(name) for name in _KEY)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_xors = (
        bit_xor(name).over(conv_window).bitwiseXOR(col(name)).alias(f"earlier_{name}")
        for name in _KEY
    )
    chunk_window = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    keys = {
        name: bit_xor(name).over(chunk_window).bitwiseXOR(col(f"earlier_{name}"))
        for name in _KEY
    }
    prefixes = turn_hashes.join(
        chunks.select("conv_id", "stretch", *preceding_xors), ["conv_id", "stretch"]
    ).select(
        *("conv_id", "depth", "n_words"),
        *(key.alias(name) for name, key in keys.items()),
        *(
            key.bitwiseXOR(col(name)).alias(f"parent_{name}")
            for name, key in keys.items()
        ),
    )
    roots = terminal_keys.selectExpr(
        "conv_id", *(f"0L AS {name}" for name in ("depth", "n_words", *_KEY))
    )
    shared_columns = (
        F.max(name).alias(name) for name in ("depth", "n_words", *_PARENT_KEY)
    )
    by_key = prefixes.unionByName(roots, allowMissingColumns=True).groupBy(*_KEY)
    nodes = by_key.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"), *shared_columns
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _link_parents(nodes: SizedTable) -> DataFrame:
    """Replace the nodes' key columns with `parent`, `parent_conv_id` and `n_children`."""
    child_counts = nodes.frame.groupBy(*_PARENT_KEY).count().toDF(*_KEY, "n_children")
    nodes_with_counts = (
        nodes.frame.join(child_counts, _KEY, "left")
        .fillna({"n_children": 0})
        .drop(*_KEY)
    )
    parents = nodes.frame.select(*_KEY, "node", "conv_id").toDF(
        *_PARENT_KEY, "parent", "parent_conv_id"
    )
    return lookup_join(
        nodes_with_counts, replace(nodes, frame=parents), _PARENT_KEY, ["node"]
    ).drop(*_PARENT_KEY)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node(node: tuple[int, int], runs: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(runs)["ids"])
        for run in runs:
            hasher.update(b"," + run["ids"])
        return {"conv_id": node[0], "depth": node[1], "ends_sha256": hasher.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        hash_node(*group)
        for group in groupby(rows, lambda row: (row["conv_id"], row["depth"]))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(digests, _DIGEST_BATCH_SIZE)
    )
