"""Byte-level BPE vocabulary and rank-based merging of pre-tokenized pieces.

A piece that is already a token is encoded directly. Any other piece is split into bytes, and the adjacent pair that
forms the lowest-ranked token is merged, leftmost first, until no merge is possible. A token's rank is also its id.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

ID_TYPE = np.dtype("<u4")

_NO_TOKEN = 2**31 - 1
_MAX_SHORT_PIECE_LENGTH = 40
_MAX_CACHED_PIECES = 400_000


class Vocabulary:
    """BPE token ranks, with a bounded cache of encoded pieces that persists for the lifetime of the Python worker."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        rank_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [rank_to_token.get(rank) for rank in range(max(rank_to_token) + 1)],
            pa.binary(),
        )

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each piece, packed as `ID_TYPE`."""
        if (
            not self._remembered
            or len(self._remembered) > len(self.ranks) + _MAX_CACHED_PIECES
        ):
            self._remembered = {
                token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()
            }
        cache = self._remembered
        cache.update(
            self._merge_short([piece for piece in pieces if piece not in cache])
        )
        return [cache.get(piece) or self._merge_long(piece) for piece in pieces]

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of mergeable id pairs and their merged token ids, with a trailing sentinel for all other pairs."""
        pair_to_id = {
            self.ranks[token[:split]] << 32 | self.ranks[token[split:]]: rank
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        }
        return pd.Index(list(pair_to_id), dtype=np.int64), np.array(
            [*pair_to_id.values(), _NO_TOKEN]
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)])

    def _merge_short(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Apply vectorized BPE merges to pieces that are not already tokens, skipping long pieces.

        All pieces with `width` ids form one matrix. Each iteration applies one merge per row, then stacks the
        remaining rows with the pieces of length `width - 1`.
        """
        pieces_by_length = defaultdict(list)
        for piece in pieces:
            pieces_by_length[len(piece)].append(piece)
        pairs, merged_ids = self._pairs
        max_width = min(max(pieces_by_length, default=0), _MAX_SHORT_PIECE_LENGTH)
        active_pieces = np.empty(0, object)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 1, -1):
            new_ids = self._byte_ids.take(
                np.frombuffer(b"".join(pieces_by_length[width]), np.uint8)
            )
            active_pieces = np.concatenate(
                [active_pieces, np.array(pieces_by_length[width], object)]
            )
            ids = np.concatenate([ids, new_ids.reshape(-1, width)])
            pair_ranks = merged_ids[
                pairs.get_indexer((ids[:, :-1] << 32 | ids[:, 1:]).ravel())
            ].reshape(-1, width - 1)
            merge_positions = pair_ranks.argmin(axis=1)
            min_ranks = pair_ranks[np.arange(len(ids)), merge_positions]
            done = min_ranks == _NO_TOKEN
            yield from zip(
                active_pieces[done],
                map(np.ndarray.tobytes, ids[done].astype(ID_TYPE)),
                strict=True,
            )
            ids = np.where(
                np.arange(width - 1) < merge_positions[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_positions] = min_ranks
            active_pieces = active_pieces[~done]
            ids = ids[~done]

    def _merge_long(self, piece: bytes) -> bytes:
        """Apply BPE merges to one piece of any length in O(n log n), using a min-heap of candidate merges."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return np.array(
            [
                self.ranks[piece[start:end]]
                for start, end in enumerate(token_ends)
                if end
            ],
            ID_TYPE,
        ).tobytes()
