"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowprose.workspace import ship_library

_SLICE_BYTES = 1024 * 1024


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes. Nulls become empty, and invalid sequences are replaced with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def map_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    content: Column,
    *extra_cols: Column | str,
    n_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to batch slices that each hold about `n_bytes` of the binary `content` column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.flatten()[0], n_bytes):
                yield func(*batch[row_slice].flatten())

    ship_library()
    return arrow_udf(process_batches, return_type)(
        F.struct(content.alias("content"), *extra_cols)
    )


def map_texts(
    func: Callable[..., Any],
    return_type: str,
    text: Column | str = "text",
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` to each row's text bytes (see `encode_utf8`) and `extra_cols` values.

    `func` receives list values as NumPy arrays and returns structs as tuples.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_slice(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_numpy(False) for column in columns))), arrow_type
        )

    return map_slices(process_slice, return_type, encode_utf8(text), *extra_cols)


def fields(struct: Column) -> Column:
    """Expand a struct into columns in a `select`, without letting downstream filters cause Spark to recompute it."""
    return inline(array(struct))


def iter_slices(contents: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows that each hold at most `n_bytes`, excluding the slice's first row."""
    slice_ids = (
        np.cumsum(pc.binary_length(contents).fill_null(0).to_numpy(), dtype=np.int64)
        // n_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(contents)]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning the values and the parent row index of each."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
