"""Prepare a table for sharing: drop, anonymise and fill columns according to a policy."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rowprose.functions import privacy
from rowprose.functions.literals import quoted
from rowprose.functions.numbers import NO_ANSWER, is_answered, format_integer_part


@dataclass(frozen=True)
class ColumnPolicy:
    """Per-column cleaning rules. Columns missing from a table are ignored.

    Attributes:
        drop: Columns to remove.
        hash: Columns replaced by `hash_prefix` and `hash_digits` hex digits of their SHA-256, salted by `hash_salt`.
        mask: Columns replaced by `mask_prefix`, X's and their last `mask_visible` characters.
        redact: Columns whose values, including nulls, are replaced by the `redaction` string.
        texts: Column -> prefix or redaction string that overrides the default.
        text_fill: Fill value for null in string columns; `None` disables filling.
        number_fill: Fill value for null and NaN in numeric columns; `None` disables filling.
    """

    drop: Sequence[str] = ()
    hash: Sequence[str] = ()
    mask: Sequence[str] = ()
    redact: Sequence[str] = ()
    hash_prefix: str = ""
    hash_digits: int = 8
    hash_salt: str = ""
    mask_prefix: str = ""
    mask_visible: int = 4
    redaction: str = "[REDACTED]"
    text_fill: str | None = None
    number_fill: float | None = NO_ANSWER
    texts: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        column_lists = (self.drop, self.hash, self.mask, self.redact)
        if any(isinstance(columns, str) for columns in column_lists):
            raise ValueError("drop, hash, mask and redact take lists of column names")
        rule_counts = Counter(
            name for columns in column_lists[1:] for name in set(columns)
        )
        if conflicts := sorted(name for name, n in rule_counts.items() if n > 1):
            raise ValueError(
                f"columns with more than one of hash, mask and redact: {conflicts}"
            )

    @property
    def anonymised(self) -> set[str]:
        """The lower-case names of the hashed, masked and redacted columns, all of which become string columns."""
        return {name.lower() for name in (*self.hash, *self.mask, *self.redact)}

    def for_column(self, name: str) -> ColumnPolicy:
        """Return the policy with the column's prefix or redaction override applied, if it has one."""
        override = self.texts.get(name)
        return (
            self
            if override is None
            else replace(
                self, hash_prefix=override, mask_prefix=override, redaction=override
            )
        )

    def pseudonym_of(self, identifier: Column) -> Column:
        return privacy.pseudonym(
            identifier, self.hash_prefix, self.hash_digits, self.hash_salt
        )

    def mask_of(self, identifier: Column) -> Column:
        return privacy.mask(identifier, self.mask_prefix, self.mask_visible)

    def redaction_of(self, _identifier: Column) -> Column:
        return lit(self.redaction)


def drop_columns(df: DataFrame, policy: ColumnPolicy) -> DataFrame:
    """Drop the columns listed in `policy.drop`."""
    return df.drop(*policy.drop)


def anonymise(df: DataFrame, policy: ColumnPolicy) -> DataFrame:
    """Hash, mask and redact the identifier columns. As with `drop`, name matching is case-insensitive."""
    transforms = {
        **{name.lower(): policy.for_column(name).pseudonym_of for name in policy.hash},
        **{name.lower(): policy.for_column(name).mask_of for name in policy.mask},
        **{
            name.lower(): policy.for_column(name).redaction_of for name in policy.redact
        },
    }
    targets = [(name, dtype) for name, dtype in df.dtypes if name.lower() in transforms]
    return df.withColumns(
        {
            name: transforms[name.lower()](_normalise_identifier(name, dtype))
            for name, dtype in targets
        }
    )


def fill_missing(
    df: DataFrame, policy: ColumnPolicy, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN with the policy's fill values in `columns`, or in all columns by default."""
    subset = [quoted(name) for name in df.columns if columns is None or name in columns]
    for fill_value in (policy.text_fill, policy.number_fill):
        if fill_value is not None:
            df = df.fillna(fill_value, subset)
    return df


def clean_table(
    df: DataFrame, policy: ColumnPolicy, fill_columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop, anonymise, then fill. This order ensures a missing identifier is never hashed as its fill value."""
    return fill_missing(
        anonymise(drop_columns(df, policy), policy), policy, fill_columns
    )


def _normalise_identifier(name: str, dtype: str) -> Column:
    """Convert a floating-point identifier to its integer part, and NaN to null. Other types are unchanged."""
    value = col(quoted(name))
    return (
        when(is_answered(value, None), format_integer_part(value))
        if dtype in ("float", "double")
        else value
    )
