"""Two tokenizers side by side: A, a byte-level BPE, and B, a SentencePiece model with byte fallback.

Both spell a space and the text, so their tokens lie along the same bytes. The offsets at which tokens of both end cut
them into *groups*, and a token of A and one of B whose bytes overlap are a *link*.

Neither tokenizer joins a word with the space after it. So a batch of texts is cut before those spaces, and each
different *word* is encoded and aligned once. Neither library ever sees more than a word of a long text. Their calls are
most of the work, so a process also remembers the ids of the words that it has met last.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowprose.llm.tasks import to_list_array, flatten_lists
from rowprose.llm.text import WHITE_SPACE

NO_EXACT_MATCH = -1

# A byte-level vocabulary writes these bytes as the Latin-1 characters that they are, and the others from U+0100 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_OF_CHARACTER = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# A run of white space is tokenised as a whole, so no text is cut after a byte that may end such a character.
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(0x100), [chr(code).encode()[-1] for code in WHITE_SPACE]
)
_SPACE_AFTER_WORD = re.compile(
    b"[^%b] " % re.escape(bytes(np.flatnonzero(_MAY_END_WHITE_SPACE).tolist()))
)
_WORD_BATCH_SIZE = 8192
_MAX_CACHE_BYTES = 6 * 1024 * 1024
_ID_LIST_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers' files and tokens' bytes, and in `twins` the id of B that has the same bytes as each id of A."""

    a_file: bytes
    b_file: bytes
    a_tokens: pa.BinaryArray
    b_tokens: pa.BinaryArray
    twins: np.ndarray

    @classmethod
    def read(cls, a_path: str | Path, b_path: str | Path) -> TokenizerPair:
        """From a `tokenizers` JSON file and a SentencePiece model. Raises `ValueError` if tokens span words."""
        a_file = Path(a_path).read_bytes()
        b_file = Path(b_path).read_bytes()
        a, b = _load_tokenizers(a_file, b_file)
        if not isinstance(a.pre_tokenizer, ByteLevel):
            raise ValueError(f"{a_path} is not a byte-level tokenizer")
        a_tokens = [
            _decode_byte_level_token(a.id_to_token(a_id))
            for a_id in range(a.get_vocab_size())
        ]
        b_tokens = [_piece_bytes(b, b_id) for b_id in range(len(b))]
        if any(map(_SPACE_AFTER_WORD.search, a_tokens + b_tokens)):
            raise ValueError("tokens that span several words are not supported")
        # A single byte may have a piece and a fallback. B uses the piece, so that comes last and prevails.
        spoken = (
            b_id
            for b_id in range(len(b))
            if not b.is_control(b_id) and not b.is_unknown(b_id)
        )
        b_ids = {
            b_tokens[b_id]: b_id for b_id in sorted(spoken, key=b.is_byte, reverse=True)
        }
        twins = np.array(
            [b_ids.get(token, NO_EXACT_MATCH) for token in a_tokens], np.int32
        )
        return cls(a_file, b_file, pa.array(a_tokens), pa.array(b_tokens), twins)

    def encode(self, words: pa.BinaryArray) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of both tokenizers for words that start with a space. None at all unless both spell the word."""
        a, b = _load_tokenizers(self.a_file, self.b_file)
        a_lots, b_lots = [], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            texts = (
                words[start : start + _WORD_BATCH_SIZE]
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            a_lots.append(
                pa.array(
                    [
                        found.ids
                        for found in a.encode_batch_fast(
                            texts, add_special_tokens=False
                        )
                    ],
                    _ID_LIST_TYPE,
                )
            )
            b_lots.append(
                pa.array(
                    b.encode([text[1:] for text in texts], num_threads=1), _ID_LIST_TYPE
                )
            )
        a_ids, b_ids = (
            pa.chunked_array(lots, _ID_LIST_TYPE).combine_chunks()
            for lots in (a_lots, b_lots)
        )
        a_spelled = _join_parts(a_ids, self.a_tokens, b"")
        b_spelled = _join_parts(b_ids, self.b_tokens, b"")
        is_spelled = pc.and_(pc.equal(a_spelled, words), pc.equal(b_spelled, words))
        return pc.if_else(is_spelled, a_ids, pa.scalar([], _ID_LIST_TYPE)), pc.if_else(
            is_spelled, b_ids, pa.scalar([], _ID_LIST_TYPE)
        )


class WordCache:
    """The ids of the most recently used words, which have at most `n_bytes` together."""

    def __init__(self, n_bytes: int = _MAX_CACHE_BYTES) -> None:
        self._n_bytes = n_bytes
        self._known = pa.RecordBatch.from_pylist(
            [],
            pa.schema(
                {"word": pa.binary(), "a_ids": _ID_LIST_TYPE, "b_ids": _ID_LIST_TYPE}
            ),
        )

    def recall(
        self, words: pa.BinaryArray, encode: Callable
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """What `TokenizerPair.encode` gives for different words. Only the unknown ones are passed to it."""
        places = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        rows = np.full(len(words), -1)
        rows[places[places >= 0]] = np.flatnonzero(places >= 0)
        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(new))
        known = pa.concat_batches(
            [self._known, pa.record_batch([new, *encode(new)], self._known.schema)]
        )
        latest_first = np.append(rows, np.flatnonzero(places < 0))
        fits = (
            pc.binary_length(known["word"]).to_numpy()[latest_first].cumsum()
            <= self._n_bytes
        )
        self._known = known.take(latest_first[fits])
        return known["a_ids"].take(rows), known["b_ids"].take(rows)


class AlignedTexts:
    """A batch of UTF-8 texts under both tokenizers. Each public method gives a column with one value per text."""

    def __init__(self, texts: pa.BinaryArray, pair: TokenizerPair) -> None:
        words, owners = _split_into_words(texts)
        distinct = words.dictionary_encode()
        ids = _get_word_cache(pair.a_file, pair.b_file).recall(
            distinct.dictionary, pair.encode
        )
        self._pair = pair
        self._lexicon = _WordAlignments(*ids, pair)
        entries = distinct.indices.to_numpy()
        is_misspelled = (
            pc.list_value_length(self._lexicon.a_ids).to_numpy()[entries] == 0
        )
        has_tokens = ~np.isin(owners, owners[is_misspelled])
        self._words = to_list_array(
            entries[has_tokens],
            owners[has_tokens].searchsorted(np.arange(len(texts) + 1)),
        )

    def n_a(self) -> pa.Array:
        return self._sizes(self._lexicon.a_ids)

    def n_b(self) -> pa.Array:
        return self._sizes(self._lexicon.b_ids)

    def n_groups(self) -> pa.Array:
        return self._sizes(self._lexicon.groups)

    def n_links(self) -> pa.Array:
        return self._sizes(self._lexicon.links)

    def groups(self) -> pa.Array:
        return self._chained(self._lexicon.groups)

    def notation(self) -> pa.Array:
        return _join_parts(self._words, self._lexicon.notation(), ";")

    def twin_links(self) -> pa.Array:
        owners, a_ids, b_ids, times = self._tally
        return self._per_text(
            self._pair.twins[a_ids] == b_ids, owners, a_id=a_ids, times=times
        )

    def other_links(self) -> pa.Array:
        owners, a_ids, b_ids, times = self._tally
        return self._per_text(
            self._pair.twins[a_ids] != b_ids,
            owners,
            a_id=a_ids,
            b_id=b_ids,
            times=times,
        )

    @cached_property
    def _tally(self) -> tuple[np.ndarray, ...]:
        """Text, id of A, id of B and number of links, for each id pair that is linked in a text."""
        n_a = len(self._pair.a_tokens)
        n_b = len(self._pair.b_tokens)
        links, owners = flatten_lists(self._chained(self._lexicon.links))
        keys, times = np.unique(owners * (n_a * n_b) + links, return_counts=True)
        owners, links = np.divmod(keys, n_a * n_b)
        return owners, *np.divmod(links, n_b), times

    def _per_text(
        self, chosen: np.ndarray, owners: np.ndarray, **columns: np.ndarray
    ) -> pa.Array:
        structs = pa.StructArray.from_arrays(
            [values[chosen].astype(np.int32) for values in columns.values()], columns
        )
        return to_list_array(
            structs, owners[chosen].searchsorted(np.arange(len(self._words) + 1))
        )

    def _offsets(self, per_entry: pa.ListArray) -> np.ndarray:
        sizes = pc.list_value_length(per_entry).take(self._words.values).to_numpy()
        return np.append(0, sizes.cumsum())[self._words.offsets.to_numpy()]

    def _sizes(self, per_entry: pa.ListArray) -> pa.Array:
        return pa.array(np.diff(self._offsets(per_entry)))

    def _chained(self, per_entry: pa.ListArray) -> pa.ListArray:
        return to_list_array(
            per_entry.take(self._words.values).flatten(), self._offsets(per_entry)
        )


class _WordAlignments:
    """For each of some different words: its `a_ids`, its `groups`, and its `links` as id of A * size of B + id of B.

    The words lie end to end. Between two neighbouring offsets at which any token ends, there is exactly one link.
    """

    def __init__(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray, pair: TokenizerPair
    ) -> None:
        a_flat = a_ids.flatten().to_numpy()
        b_flat = b_ids.flatten().to_numpy()
        a_ends = pc.binary_length(pair.a_tokens).to_numpy()[a_flat].cumsum()
        b_ends = pc.binary_length(pair.b_tokens).to_numpy()[b_flat].cumsum()
        n_ending = np.bincount(np.append(a_ends, b_ends))
        link_ends = np.flatnonzero(n_ending)
        a_places = a_ends.searchsorted(link_ends)
        b_places = b_ends.searchsorted(link_ends)
        a_cuts, b_cuts = (
            np.append(0, places[n_ending[link_ends] == 2] + 1)
            for places in (a_places, b_places)
        )
        groups = pa.StructArray.from_arrays(
            [to_list_array(a_flat, a_cuts), to_list_array(b_flat, b_cuts)],
            ["a_ids", "b_ids"],
        )
        links = (
            a_flat[a_places].astype(np.int64) * len(pair.b_tokens) + b_flat[b_places]
        )
        self.a_ids, self.b_ids = a_ids, b_ids
        self.groups = to_list_array(groups, a_cuts.searchsorted(a_ids.offsets))
        self.links = to_list_array(links, a_places.searchsorted(a_ids.offsets))

    def notation(self) -> pa.Array:
        sides = (
            pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
            for ids in self.groups.values.flatten()
        )
        return pc.binary_join(
            to_list_array(
                pc.binary_join_element_wise(*sides, "|"), self.groups.offsets
            ),
            ";",
        )


@lru_cache(maxsize=2)
def _load_tokenizers(
    a_file: bytes, b_file: bytes
) -> tuple[Tokenizer, SentencePieceProcessor]:
    # A task has one core, but the library would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    a = Tokenizer.from_buffer(a_file)
    a.encode_special_tokens = True
    a.no_truncation()
    a.no_padding()
    return a, SentencePieceProcessor(model_proto=b_file)


@lru_cache(maxsize=2)
def _get_word_cache(_a_file: bytes, _b_file: bytes) -> WordCache:
    return WordCache()


def _decode_byte_level_token(entry: str) -> bytes:
    return entry.translate(_BYTE_OF_CHARACTER).encode("latin-1", "replace")


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(piece_id)
        else piece.replace(_PIECE_SPACE, " ").encode()
    )


def _join_parts(
    places: pa.ListArray, parts: pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        to_list_array(parts.take(places.values), places.offsets), separator
    )


def _split_into_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of a space and each text that is not empty, and their texts' rows. None is a space alone."""
    spaced = [b" " + text if text else b"" for text in texts.to_pylist()]
    content = np.frombuffer(b"".join(spaced), np.uint8)
    text_offsets = np.cumsum([0, *map(len, spaced)])
    is_cut = np.zeros(len(content) + 1, bool)
    is_cut[1:-1] = (content[1:] == ord(" ")) & ~_MAY_END_WHITE_SPACE[content[:-1]]
    is_cut[text_offsets - 1] = False
    is_cut[text_offsets] = True
    offsets = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return words, text_offsets.searchsorted(offsets[:-1], side="right") - 1
