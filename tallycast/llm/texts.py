"""Vectorized byte, code point and word representations of text, so tasks process whole batches instead of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.ragged import Ragged, span_hashes

LETTER, NUMBER, SPACE, MARK, UPPER, UNSPACED = (1 << bit for bit in range(6))


def utf8_widths(codepoints: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return (
        np.ones(len(codepoints), np.uint8)
        + (codepoints >= 0x80)
        + (codepoints >= 0x800)
        + (codepoints >= 0x10000)
    )


def to_binary(data: Ragged) -> pa.LargeBinaryArray:
    """Convert a ragged byte array to an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(data.offsets), pa.py_buffer(data.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(data), buffers)


def _build_character_flags() -> np.ndarray:
    codepoints = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    encoded = np.frombuffer(str(codepoints, "utf-32-le").encode(), np.uint8)
    characters = to_binary(Ragged.of_sizes(encoded, utf8_widths(codepoints))).cast(
        pa.large_string()
    )
    masks_by_flag = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: pc.utf8_is_space(characters),
        MARK: pc.match_substring_regex(characters, r"^\pM"),
        UPPER: pc.utf8_is_upper(characters),
        UNSPACED: pc.match_substring_regex(
            characters, r"^[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
        ),
    }
    flags = np.zeros(0x110000, np.uint8)
    for flag, mask in masks_by_flag.items():
        flags[codepoints[mask.to_numpy(zero_copy_only=False)]] |= flag
    flags[0x1C:0x20] = (
        0  # Arrow treats the four information separators as whitespace; Unicode does not.
    )
    return flags


CHARACTER_FLAGS = _build_character_flags()


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Texts must be non-null."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, so ``bytes.split()`` splits on ASCII whitespace only (0x20, 0x09-0x0D)."""
    return texts.cast(pa.large_binary()).to_pylist()


def code_points(texts: pa.Array) -> Ragged:
    """Return the code points of each text. Texts must be non-null."""
    codepoints = np.frombuffer(
        str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    return Ragged.of_sizes(codepoints, pc.utf8_length(texts).to_numpy())


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, as offsets into its bytes or code points."""

    units: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def find(cls, units: Ragged, in_word: np.ndarray, can_merge: np.ndarray) -> "Words":
        """Find word boundaries. ``in_word`` marks word units; adjacent ``can_merge`` units share a word."""
        merged = np.zeros(len(in_word) + 1, bool)
        merged[1:-1] = can_merge[1:] & can_merge[:-1]
        merged[units.offsets] = False
        return cls(
            units,
            np.flatnonzero(in_word & ~merged[:-1]),
            np.flatnonzero(in_word & ~merged[1:]) + 1,
        )

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalization."""
        data = utf8_bytes(texts)
        in_word = (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
        return cls.find(data, in_word, in_word)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
        codepoints = code_points(pc.utf8_lower(texts))
        flags = CHARACTER_FLAGS.take(codepoints.values)
        in_word = flags & (LETTER | NUMBER | MARK) > 0
        return cls.find(codepoints, in_word, in_word & (flags & UNSPACED == 0))

    def hashes(self, prefix_length: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` units, grouped by text."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        offsets = np.searchsorted(self.starts, self.units.offsets)
        return Ragged(span_hashes(self.units.values, self.starts, ends), offsets)
