r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a class that encodes the pattern's lookahead, and a small finite-state machine over the
classes marks where each piece starts. Each class is a state transition function. Function composition is associative,
so a prefix scan computes the state at every position in a few vectorized steps (Hillis and Steele 1986).
"""

import numpy as np
import pyarrow as pa

from tallycast.llm.ragged import Ragged
from tallycast.llm.texts import (
    CHARACTER_FLAGS,
    LETTER,
    NUMBER,
    SPACE,
    code_points,
    utf8_bytes,
)

_SHORT_CONTRACTIONS = ("s", "t", "m", "d")
_LONG_CONTRACTIONS = ("re", "ve", "ll")

# The last two classes are whitespace followed by a non-whitespace character.
(
    _OTHER,
    _LETTER,
    _NUMBER,
    _SHORT_QUOTE,
    _LONG_QUOTE,
    _WHITE,
    _LAST_WHITE,
    _LEADING_SPACE,
) = range(8)
(
    _CLOSED,
    _IN_OTHERS,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_WHITE,
    _AFTER_SPACE,
    _ONE_MORE,
    _TWO_MORE,
) = range(8)

# Class -> (next state when it starts a new piece, {state: next state} when it continues the current piece).
_TRANSITION_RULES = {
    _OTHER: (_IN_OTHERS, {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS}),
    _LETTER: (
        _IN_LETTERS,
        {
            _IN_LETTERS: _IN_LETTERS,
            _AFTER_SPACE: _IN_LETTERS,
            _TWO_MORE: _ONE_MORE,
            _ONE_MORE: _CLOSED,
        },
    ),
    _NUMBER: (_IN_NUMBERS, {_IN_NUMBERS: _IN_NUMBERS, _AFTER_SPACE: _IN_NUMBERS}),
    _SHORT_QUOTE: (_ONE_MORE, {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS}),
    _LONG_QUOTE: (_TWO_MORE, {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS}),
    _WHITE: (_IN_WHITE, {_IN_WHITE: _IN_WHITE}),
    _LAST_WHITE: (_CLOSED, {}),
    _LEADING_SPACE: (_AFTER_SPACE, {}),
}
_STATES = range(8)


def _build_transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return the transition functions of all class sequences, single classes first, and their composition table."""
    functions = [
        tuple(continuations.get(state, start_state) for state in _STATES)
        for start_state, continuations in _TRANSITION_RULES.values()
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    while new_functions := {
        compose(first, second) for first in functions for second in functions
    } - set(functions):
        functions += sorted(new_functions)
    table = [
        [functions.index(compose(first, second)) for second in functions]
        for first in functions
    ]
    return np.array(functions, np.uint8), np.array(table, np.uint8)


_FUNCTIONS, _THEN = _build_transition_functions()
_IS_STATE_DEPENDENT = _FUNCTIONS.min(axis=1) != _FUNCTIONS.max(axis=1)
_STARTS_PIECE = np.array(
    [
        [state not in continuations for state in _STATES]
        for _, continuations in _TRANSITION_RULES.values()
    ]
)
_CLASS_OF_FLAGS = np.select(
    [np.arange(256) & flag > 0 for flag in (LETTER, NUMBER, SPACE)],
    [_LETTER, _NUMBER, _WHITE],
    _OTHER,
).astype(np.uint8)


def _classify_code_points(chars: Ragged) -> np.ndarray:
    classes = _CLASS_OF_FLAGS.take(CHARACTER_FLAGS.take(chars.values))
    is_whitespace = classes == _WHITE
    is_non_whitespace = np.append(~is_whitespace, False)
    is_non_whitespace[chars.offsets] = False
    is_last_whitespace = is_whitespace & is_non_whitespace[1:]
    classes[is_last_whitespace] = _LAST_WHITE
    classes[is_last_whitespace & (chars.values == ord(" "))] = _LEADING_SPACE

    quote_positions = np.flatnonzero(chars.values == ord("'"))
    remaining_chars = (
        chars.offsets[np.searchsorted(chars.offsets, quote_positions, side="right")]
        - quote_positions
    )
    for quote_class, suffixes in (
        (_SHORT_QUOTE, _SHORT_CONTRACTIONS),
        (_LONG_QUOTE, _LONG_CONTRACTIONS),
    ):
        for suffix in suffixes:
            matches = quote_positions[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[chars.values[matches + offset] == ord(letter)]
            classes[matches] = quote_class
    return classes


def _states_before(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state of the finite-state machine before each code point."""
    functions = classes.copy()
    # Start each text as if whitespace had just ended a piece, so no state carries over from the previous text.
    functions[text_starts] = _THEN[_LAST_WHITE, classes[text_starts]]
    # Each step doubles the lookback window. A position is resolved once its composed function is constant.
    unresolved = np.flatnonzero(_IS_STATE_DEPENDENT.take(functions))
    stride = 1
    while len(unresolved):
        composed = _THEN.take(
            functions[unresolved - stride].astype(np.uint16) * len(_THEN)
            + functions[unresolved]
        )
        functions[unresolved] = composed
        unresolved = unresolved[_IS_STATE_DEPENDENT.take(composed)]
        stride = 2 * stride
    states = np.roll(_FUNCTIONS[:, _CLOSED].take(functions), 1)
    states[text_starts] = _CLOSED
    return states


def split_pieces(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split texts into pieces. Return the bytes of each piece and the offsets that delimit each text's pieces."""
    data = utf8_bytes(texts)
    chars = code_points(texts)
    classes = _classify_code_points(chars)
    states = _states_before(classes, chars.offsets[:-1][chars.sizes() > 0])
    is_start = data.values & 0xC0 != 0x80
    is_start[is_start] = _STARTS_PIECE.take(classes * len(_STATES) + states)
    starts = np.flatnonzero(is_start)
    return Ragged(data.values, np.append(starts, len(data.values))), np.searchsorted(
        starts, data.offsets
    )
