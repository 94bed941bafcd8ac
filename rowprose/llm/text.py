"""NumPy utilities for word splitting, n-gram hashing and character classification of UTF-8 text.

A *word* is a run of bytes other than ASCII whitespace (space and U+0009 to U+000D).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

LETTER, NUMBER, SIGN, SPACE = range(4)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_SURROGATES = slice(0xD800, 0xE000)
_WORD_ALIGNED_CHUNK = re.compile(rb".{1,1048576}\S*", re.DOTALL)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def words(text: bytes) -> Iterator[bytes]:
    """Iterate over the words in a text, splitting long texts in chunks of about 1 MiB."""
    return chain.from_iterable(
        chunk[0].split() for chunk in _WORD_ALIGNED_CHUNK.finditer(text)
    )


def word_hashes(text: bytes) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words(text)), np.uint64)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words as two arrays."""
    is_word_byte = _IS_WORD_BYTE.take(np.frombuffer(b" %b " % text, np.uint8))
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return boundaries[0::2], boundaries[1::2]


@cache
def odd_factors(n: int, purpose: str = "") -> np.ndarray:
    """Return `n` deterministic, pseudorandom odd multipliers. Multiplying by one is a bijection on 64-bit integers."""
    return np.array(
        [xxh3_64_intdigest(f"{purpose}{n}:{i}".encode()) | 1 for i in range(n)],
        np.uint64,
    )


def ngram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of unsigned 64-bit items. Return an empty array if there are fewer than `n` items."""
    return np.correlate(items, odd_factors(n)) if len(items) >= n else items[:0]


def code_points(text: bytes | memoryview) -> np.ndarray:
    return np.frombuffer(str(text, "utf-8").encode("utf-32-le"), "<u4")


def character_offsets(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append((utf8_bytes & 0xC0) != 0x80, True))


@cache
def character_classes() -> np.ndarray:
    """Map each code point to `LETTER` (category L), `NUMBER` (category N), `SPACE` (White_Space) or `SIGN`."""
    characters = _all_characters()
    classes = np.full(len(characters), SIGN, np.uint8)
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[list(WHITE_SPACE)] = SPACE
    return classes


@cache
def case_folding(keep_numbers: bool) -> np.ndarray:
    """Map letters, combining marks and (if `keep_numbers`) numbers to lowercase, and other code points to a space."""
    characters = _all_characters()
    classes = character_classes()
    is_mark = np.asarray(pc.match_substring_regex(characters, r"\pM"))
    keep_mask = (classes == LETTER) | is_mark | (keep_numbers & (classes == NUMBER))
    lowercase = pc.binary_join(
        pa.ListArray.from_arrays([0, len(characters)], pc.utf8_lower(characters)), ""
    )
    return np.where(
        keep_mask, code_points(lowercase[0].as_py().encode()), ord(" ")
    ).astype("<u4")


def _all_characters() -> pa.Array:
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes[_SURROGATES] = ord("?")
    utf8_bytes = codes.tobytes().decode("utf-32-le").encode()
    offsets = character_offsets(np.frombuffer(utf8_bytes, np.uint8)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(codes), pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
    )
