"""Byte-level BPE encoding and decoding of documents, without special tokens.

The texts in a batch are stored contiguously in one Arrow buffer. `pretokenize` finds the piece boundaries, pieces are
slices of that buffer, and each distinct piece is merged once and cached. Offsets are tracked at every level: they map
ids to texts, so a batch can be decoded in one step, and each id to its bytes in the text. No shuffle is required, and
only the vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, get, length, substr

from rowprose.llm.merges import ID_TYPE, Vocabulary
from rowprose.llm.pretokenize import piece_offsets
from rowprose.llm.tasks import (
    to_list_array,
    fields,
    map_slices,
    ship_library,
    encode_utf8,
)

OUTPUTS = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("n_tokens", "token_ids", "token_offsets"),
) -> DataFrame:
    """Tokenize each document and return `doc_id` and the selected `outputs`.

        n_tokens, token_ids  the token count and the token ids
        token_offsets        each token's starting byte offset in the text
        packed_ids           the ids as little-endian unsigned 32-bit integers, the format that trainers read
        decoded              the bytes decoded from the ids, for a round-trip check in the same pass

    Null text is treated as empty and yields no ids. Special token names are treated as plain text. Texts are never
    truncated, and each needs about 40 times its size in memory. Duplicate rows are preserved, extra columns are
    ignored, and empty input returns no rows.
    """
    if not outputs or not set(outputs) <= set(OUTPUTS):
        raise ValueError(f"outputs must be some of {', '.join(OUTPUTS)}")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        batch = _EncodedBatch.of_texts(texts, broadcast_vocab.value)
        return pa.StructArray.from_arrays(
            [getattr(batch, name)() for name in outputs], list(outputs)
        )

    schema = ", ".join(f"{name}: {OUTPUTS[name]}" for name in outputs)
    return docs.select(
        "doc_id",
        fields(map_slices(encode_batch, f"struct<{schema}>", encode_utf8("text"))),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, adding or replacing the `decoded` column. It is binary because ids may end mid-character.

    The result is null if `token_ids` is null or contains a null or out-of-vocabulary id.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        in_range = (ids >= 0) & (ids < len(broadcast_vocab.value.tokens))
        batch = _EncodedBatch(
            np.where(in_range, ids, 0),
            np.append(0, sizes.cumsum()),
            broadcast_vocab.value,
        )
        is_decodable = np.array(id_lists.is_valid())
        is_decodable[
            np.repeat(np.arange(len(sizes)), sizes)[
                ~(in_range & np.asarray(batch.spelled.is_valid()))
            ]
        ] = False
        return pc.if_else(is_decodable, batch.decoded(), None)

    ship_library()
    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")("token_ids"))


def token_span(
    text: Column | str,
    token_offsets: Column | str,
    start: Column | int,
    stop: Column | int,
) -> Column:
    """Return the bytes of the zero-based token range `[start, stop)` by slicing the text, without decoding."""
    content = encode_utf8(text)
    start_offset, end_offset = (
        coalesce(get(token_offsets, index), length(content)) for index in (start, stop)
    )
    return substr(content, start_offset + 1, end_offset - start_offset)


@dataclass(frozen=True)
class _EncodedBatch:
    """The concatenated token `ids` of a batch of texts. `starts` holds each text's start offset plus the end offset."""

    ids: np.ndarray
    starts: np.ndarray
    vocabulary: Vocabulary

    @classmethod
    def of_texts(cls, texts: pa.Array, vocabulary: Vocabulary) -> _EncodedBatch:
        content, text_offsets = _get_binary_buffers(texts)
        boundaries = piece_offsets(content, text_offsets)
        pieces = _build_binary_array(content, boundaries).dictionary_encode()
        encoded_pieces = pa.array(
            vocabulary.encode_pieces(pieces.dictionary.to_numpy(False).tolist()),
            pa.binary(),
        )
        packed_ids, piece_starts = _get_binary_buffers(
            encoded_pieces.take(pieces.indices)
        )
        starts = piece_starts[boundaries.searchsorted(text_offsets)] // ID_TYPE.itemsize
        return cls(packed_ids.view(ID_TYPE), starts, vocabulary)

    @cached_property
    def spelled(self) -> pa.Array:
        return self.vocabulary.tokens.take(self.ids)

    def n_tokens(self) -> pa.Array:
        return pa.array(np.diff(self.starts), pa.int64())

    def token_ids(self) -> pa.Array:
        return to_list_array(self.ids.astype(np.int32), self.starts)

    def token_offsets(self) -> pa.Array:
        _, offsets = _get_binary_buffers(self.spelled)
        return to_list_array(
            offsets[:-1] - offsets[self.starts[:-1]].repeat(np.diff(self.starts)),
            self.starts,
        )

    def packed_ids(self) -> pa.Array:
        return _build_binary_array(self.ids, self.starts * ID_TYPE.itemsize)

    def decoded(self) -> pa.Array:
        content, offsets = _get_binary_buffers(self.spelled)
        return _build_binary_array(content, offsets[self.starts])


def _get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow array's data buffer, and the value offsets into that view."""
    array = array.cast(pa.binary())
    _, offsets, content = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
