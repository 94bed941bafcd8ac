"""Multi-level aggregation of per-block key counts into corpus-wide totals, with bounded fan-in.

Sending each block's keys directly to the tasks that own them would make the row count quadratic in corpus size, and the
owner of a hot key would receive a row from every block. Instead, block ids are treated as base-`radix` numbers. At each
level, a row is routed to a *node* by replacing one digit of the sender's id with a digit derived from the key hash.
Each node sums counts by key before forwarding them, so after the last level each key and its total are on a single
node. The totals are sent back through the same nodes.

At every level, a node therefore receives and sends at most `radix` rows and holds about as many keys as one block.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rowprose.llm.arrays import run_start_mask
from rowprose.llm.text import odd_factors

MAX_FAN_IN = 128


@dataclass(frozen=True)
class BlockRouter:
    """Routes 64-bit keys between blocks numbered from 0. Each key has one count per name in `counts`."""

    radix: int
    n_levels: int
    counts: tuple[str, ...]

    @classmethod
    def among(
        cls, n_blocks: int, count_names: tuple[str, ...], max_fan_in: int = MAX_FAN_IN
    ) -> BlockRouter:
        """Build a router with the fewest levels that satisfy `max_fan_in`, and the smallest radix for that depth.

        Uses at least two levels so that no node receives rows from every block.
        """
        if max_fan_in < 2:
            raise ValueError("max_fan_in must be at least 2")
        n_levels = next(levels for levels in count(2) if max_fan_in**levels >= n_blocks)
        return cls(
            next(radix for radix in count(1) if radix**n_levels >= n_blocks),
            n_levels,
            count_names,
        )

    @property
    def request_schema(self) -> str:
        return f"{self._answer_schema}, keys binary"

    def requests(
        self,
        sender: int,
        keys: np.ndarray,
        counts: Mapping[str, np.ndarray],
        level: int = 0,
    ) -> pa.Table:
        """Build request rows from a block's distinct, ascending keys and their counts. Runs on executors."""
        order, digits = self._route(keys, level)
        starts = np.flatnonzero(run_start_mask(digits))
        place_value = self.radix ** (self.n_levels - 1 - level)
        deltas = np.diff(keys[order], prepend=0)
        deltas[starts] = keys[order[starts]]
        receivers = (
            sender + (digits[starts] - sender // place_value % self.radix) * place_value
        )
        compressed = {
            name: _compress_runs(counts[name][order], starts) for name in self.counts
        } | {"keys": _compress_runs(deltas, starts)}
        sizes = np.diff(starts, append=len(keys))
        return pa.table(
            {
                "sender": [sender] * len(starts),
                "receiver": receivers,
                "size": sizes,
                **compressed,
            }
        )

    def answers(self, requests: DataFrame, level: int = 0) -> DataFrame:
        """Return one response row per request, with its `sender` and the totals for its keys."""

        def aggregate_and_respond(received: pa.Table) -> pa.Table:
            _, key_indices, sums = self._merged(received)
            return self._replies(received, key_indices, sums)

        def aggregate_and_forward(received: pa.Table) -> pa.Table:
            keys, _, sums = self._merged(received)
            return self.requests(received["receiver"][0].as_py(), keys, sums, level + 1)

        def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            keys, key_indices, _ = self._merged(received)
            return self._replies(
                received, key_indices, self.totals(keys, responses, level + 1)
            )

        requests_by_node = requests.groupBy("receiver")
        if level + 1 == self.n_levels:
            return requests_by_node.applyInArrow(
                aggregate_and_respond, self._answer_schema
            )
        next_level_responses = self.answers(
            requests_by_node.applyInArrow(aggregate_and_forward, self.request_schema),
            level + 1,
        )
        return requests_by_node.cogroup(
            next_level_responses.groupBy("sender")
        ).applyInArrow(relay_responses, self._answer_schema)

    def totals(
        self, keys: np.ndarray, responses: pa.Table, level: int = 0
    ) -> dict[str, np.ndarray]:
        """Decode the totals for a block's requested keys from its `responses`. Runs on executors."""
        order, _ = self._route(keys, level)
        responses = responses.sort_by("receiver")
        totals = {name: np.empty_like(keys) for name in self.counts}
        for name in self.counts:
            totals[name][order] = _decompress_runs(responses, name)
        return totals

    @property
    def _answer_schema(self) -> str:
        return ", ".join(
            [
                "sender bigint",
                "receiver bigint",
                "size bigint",
                *(f"{n} binary" for n in self.counts),
            ]
        )

    def _route(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort the keys by routing digit at `level`, and the sorted digits."""
        digits = (
            keys.view(np.uint64) * odd_factors(1, f"level {level}") >> 32
        ) * self.radix >> 32
        order = digits.astype(np.min_scalar_type(self.radix)).argsort(kind="stable")
        return order, digits[order].astype(np.int64)

    def _merged(
        self, received: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Return a node's distinct keys in ascending order, each received key's index into them, and per-key sums."""
        runs = np.split(
            _decompress_runs(received, "keys"), _start_offsets(received)[1:]
        )
        key_indices, keys = pd.factorize(
            np.concatenate([deltas.cumsum() for deltas in runs]), sort=True
        )
        sums = {
            name: np.bincount(key_indices, _decompress_runs(received, name)).astype(
                np.int64
            )
            for name in self.counts
        }
        return keys, key_indices, sums

    def _replies(
        self,
        received: pa.Table,
        key_indices: np.ndarray,
        totals: Mapping[str, np.ndarray],
    ) -> pa.Table:
        compressed = {
            name: _compress_runs(totals[name][key_indices], _start_offsets(received))
            for name in self.counts
        }
        return pa.table(
            {name: received[name] for name in ("sender", "receiver", "size")}
            | compressed
        )


def _start_offsets(rows: pa.Table) -> np.ndarray:
    sizes = rows["size"].to_numpy()
    return sizes.cumsum() - sizes


def _compress_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the integers into runs at `starts`, then byte-shuffle (group by byte position) and compress each run."""
    byte_planes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
    return pa.array(
        [
            pa.compress(run.tobytes("F"), "zstd", asbytes=True)
            for run in np.split(byte_planes, starts[1:])
        ]
    )


def _decompress_runs(rows: pa.Table, column: str) -> np.ndarray:
    runs = zip(rows[column].to_pylist(), rows["size"].to_pylist(), strict=True)
    byte_planes = [
        np.frombuffer(pa.decompress(run, 8 * size, "zstd"), np.uint8).reshape(8, size)
        for run, size in runs
    ]
    return (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T).view("<i8").ravel()
    )
