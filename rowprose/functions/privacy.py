"""Column expressions for pseudonymizing and masking PII."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    repeat,
    right,
    sha2,
    substring,
    upper,
)

# Placeholder appended to the prefix when the identifier is null.
UNKNOWN = "UNKNOWN"
# Minimum number of X characters, so a mask does not reveal that a value is short.
MIN_MASK_LENGTH = 4


def pseudonym(
    identifier: Column, prefix: str = "", digits: int = 8, salt: str = ""
) -> Column:
    """Return `prefix` plus the leading hex digits of the identifier's SHA-256, hashed without normalization.

    With eight digits, collisions are likely by about 100,000 identifiers, and without a secret salt a pseudonym can be
    reversed by brute force. Increase `digits` and set `salt` before using pseudonyms as join keys or publishing them.
    """
    digest = sha2(concat(lit(salt), identifier.cast("string")), 256)
    return _add_prefix(prefix, upper(substring(digest, 1, digits)))


def mask(identifier: Column, prefix: str = "", visible: int = 4) -> Column:
    """Mask all but the last `visible` characters of the identifier with X's, and prepend `prefix`."""
    text = identifier.cast("string")
    mask_chars = repeat(
        lit("X"), greatest(length(text) - visible, lit(MIN_MASK_LENGTH))
    )
    return _add_prefix(prefix, concat(mask_chars, right(text, lit(visible))))


def _add_prefix(prefix: str, value: Column) -> Column:
    return concat(lit(prefix), coalesce(value, lit(UNKNOWN)))
