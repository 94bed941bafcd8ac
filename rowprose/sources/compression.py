"""Streaming decompression, with the codec selected by case-insensitive file suffix."""

from __future__ import annotations

import bz2
import lzma
import zipfile
from collections.abc import Callable
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

# The metadata directory that macOS adds to ZIP archives.
_MACOS_METADATA_PREFIX = "__MACOSX/"


def _open_single_zip_member(file: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(file)
    names = [
        name
        for name in archive.namelist()
        if not name.endswith("/") and not name.startswith(_MACOS_METADATA_PREFIX)
    ]
    if len(names) != 1:
        raise ValueError(f"a ZIP archive must hold exactly one file, not {len(names)}")
    return archive.open(names[0])


DECOMPRESSORS: dict[str, Callable[[BinaryIO], BinaryIO]] = {
    "bz2": bz2.open,
    "gz": partial(pa.CompressedInputStream, compression="gzip"),
    "xz": lzma.open,
    "zip": _open_single_zip_member,
    "zst": partial(pa.CompressedInputStream, compression="zstd"),
}


def suffix(file_name: Column | str) -> Column:
    """Return the compression suffix in its original case, without the dot, or null if there is no supported suffix."""
    return nullif(
        regexp_extract(file_name, rf"(?i)\.({'|'.join(DECOMPRESSORS)})\z", 1), lit("")
    )
