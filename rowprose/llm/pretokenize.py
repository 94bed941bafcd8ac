r"""Pre-tokenization for byte-level BPE without a regular expression.

Pre-token boundaries match the GPT-2 split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character gets a class from a lookup table, refined by one or two characters of lookahead. The rest of the pattern
reduces to an eight-state machine in which each class is a transition function. Function composition is associative, so
a parallel prefix scan (Ladner and Fischer, 1980) computes the state at every character in a few array operations.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from rowprose.llm.text import (
    LETTER,
    NUMBER,
    SIGN,
    SPACE,
    character_classes,
    character_offsets,
    code_points,
)

# Refined classes: the last whitespace character before non-whitespace (a space or any other), and an apostrophe that
# starts a one- or two-letter contraction. Each state is named after the class that starts that kind of pre-token.
_LEADING_BLANK, _LAST_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)
_COMPLETE = _LAST_SPACE
_N_CLASSES = 8

_SIGN_CLASSES = (SIGN, _SHORT_CONTRACTION, _LONG_CONTRACTION)
# (state, class) -> next state, for characters that continue the current pre-token. Any other starts a new one.
_CONTINUATIONS = {
    **{
        (state, char_class): char_class
        for char_class in (LETTER, NUMBER)
        for state in (char_class, _LEADING_BLANK)
    },
    **{
        (state, char_class): SIGN
        for char_class in _SIGN_CLASSES
        for state in (SIGN, _LEADING_BLANK)
    },
    (SPACE, SPACE): SPACE,
    (_LONG_CONTRACTION, LETTER): _SHORT_CONTRACTION,
    (_SHORT_CONTRACTION, LETTER): _COMPLETE,
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _StateMachine(NamedTuple):
    """Transition functions by index: first the constant functions, then one per class, then their compositions.

    `composed[f, g]` is the index of "apply f, then g", and `begins[state, class]` is true if a new pre-token starts.
    """

    composed: np.ndarray
    begins: np.ndarray


def piece_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each pre-token's start byte offset, then the end offset, for the concatenated UTF-8 texts in `content`.

    `text_offsets` likewise holds each text's start offset, then the end offset. Pre-tokens never span two texts.
    """
    offsets = character_offsets(content)
    codes = code_points(content.data)
    is_boundary = np.zeros(len(offsets), bool)
    is_boundary[offsets.searchsorted(text_offsets)] = True
    classes = _refine_classes(codes, is_boundary)
    machine = _build_state_machine()
    # The state resets at the start of each text, so every prefix composes to a constant function that gives the state.
    states = _prefix_scan(
        np.where(is_boundary[:-1], classes, classes + _N_CLASSES), machine.composed
    )
    is_boundary[1:-1] |= _lookup_entries(machine.begins, states[:-1], classes[1:])
    return offsets[is_boundary]


def _refine_classes(codes: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    classes = character_classes().take(codes)
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    classes[last_spaces] = np.where(
        codes[last_spaces] == ord(" "), _LEADING_BLANK, _LAST_SPACE
    )
    apostrophes = np.flatnonzero(codes == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        classes[matches] = _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
    return classes


def _prefix_scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Return the composition of every prefix: compose adjacent pairs, scan them, then fill in the even positions."""
    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _prefix_scan(
        _lookup_entries(composed, functions[:-1:2], functions[1::2]), composed
    )
    prefixes[2::2] = _lookup_entries(composed, prefixes[1:-1:2], functions[2::2])
    return prefixes


def _lookup_entries(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


@cache
def _build_state_machine() -> _StateMachine:
    states = classes = range(_N_CLASSES)
    constants = [(state,) * len(states) for state in states]
    transitions = [
        tuple(_CONTINUATIONS.get((state, char_class), char_class) for state in states)
        for char_class in classes
    ]
    functions = constants + transitions
    for function in functions:
        for transition in transitions:
            if (
                composition := _compose_transitions(function, transition)
            ) not in functions:
                functions.append(composition)
    composed = [
        [functions.index(_compose_transitions(first, second)) for second in functions]
        for first in functions
    ]
    starts_pretoken = [
        [(state, char_class) not in _CONTINUATIONS for char_class in classes]
        for state in states
    ]
    return _StateMachine(np.array(composed, np.uint8), np.array(starts_pretoken))


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
