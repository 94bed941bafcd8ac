"""Regex rules for detecting PII leaks in training text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    get,
    lit,
    regexp_extract_all,
    when,
)

# Word characters. The letter U+10000 is listed explicitly because Java lookbehinds operate on whole code points only
# if the pattern itself contains a character above U+FFFF.
_WORD_CHAR = "[\\p{L}\\p{N}_\U00010000]"

# Every region code and long number starts like `12.34` or `12345`. Testing for this prefix only at digits is about
# twice as fast as testing at every character.
_NUMBER_PREFILTER = r"^(?:(?>\D*)(?!\d\d[.\d]\d\d)\d)*+(?>\D*)\d"


@dataclass(frozen=True)
class LeakRule:
    """A rule that flags whole-word regex matches as leaks.

    Attributes:
        name: Rule name reported with each violation.
        pattern: Java regular expression, in which `\\d` matches any Unicode decimal digit.
        exempt_prefixes: Matches immediately preceded by one of these prefixes are ignored.
        echo: Whether violations may include the matched text.
        clue: Cheap prefilter regex that must match every text with a leak. Rules with the same prefilter share a scan.
        start: Regex for the first character of a match, used to skip the word-boundary check at other positions.
    """

    name: str
    pattern: str
    exempt_prefixes: tuple[str, ...] = ()
    echo: bool = True
    clue: str = ""
    start: str = ""

    @property
    def regex(self) -> str:
        """The full regex, anchored at word boundaries so that a long digit sequence is scanned only once."""
        exemptions = "".join(
            f"(?<!{re.escape(prefix)})" for prefix in self.exempt_prefixes
        )
        return f"(?U)(?={self.start})(?<!{_WORD_CHAR}){exemptions}(?:{self.pattern})(?!{_WORD_CHAR})"

    def may_match(self, text: Column) -> Column:
        """Apply the prefilter, which can produce false positives but no false negatives."""
        return text.rlike(f"(?U){self.clue}")

    def first_match(self, text: Column) -> Column:
        """Return the first leak in the text, or null if there is none."""
        return get(self.all_matches(text), 0)

    def all_matches(self, text: Column) -> Column:
        """Return all leaks in the text, in order of appearance."""
        return regexp_extract_all(text, lit(self.regex), 0)


_NUMBER_HINTS = {"clue": _NUMBER_PREFILTER, "start": r"\d"}

# Dotted region codes, 16-digit family-card numbers, and raw meter numbers of 8 digits or more.
REGION_CODE = LeakRule(
    "leak_region_code", r"\d{2}\.\d{2}(?:\.\d{2,5})?", **_NUMBER_HINTS
)
CARD_NUMBER = LeakRule("leak_card_number", r"\d{16}", echo=False, **_NUMBER_HINTS)
LONG_NUMBER = LeakRule(
    "leak_long_number", r"\d{8,}", exempt_prefixes=("PLN-",), **_NUMBER_HINTS
)
LEAK_RULES = (REGION_CODE, CARD_NUMBER, LONG_NUMBER)


def find_first_leaks(text: Column, rules: tuple[LeakRule, ...] = LEAK_RULES) -> Column:
    """Return an array of each rule's first match, with null for rules that do not match.

    Text that matches no prefilter is scanned once per distinct prefilter rather than once per rule.
    """
    is_candidate = lit(False)
    for rule in {rule.clue: rule for rule in rules}.values():
        is_candidate |= rule.may_match(text)
    null_matches = array_repeat(lit(None).cast("string"), len(rules))
    return when(
        is_candidate, array(*(rule.first_match(text) for rule in rules))
    ).otherwise(null_matches)
