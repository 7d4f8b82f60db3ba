"""Vectorised word, line and character operations on a text column."""

import sys
import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugehouse.llm.arrays import RaggedArray, hash_spans, lengths_to_offsets


class CharClass(IntEnum):
    SYMBOL = 0
    SPACE = 1
    STOP = 2
    DIGIT = 3
    MARK = 4
    LETTER = 5
    CAPITAL = 6


class Spans(NamedTuple):
    """Index ranges into a flat array; ``offsets[i:i + 2]`` delimits the spans of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(hash_spans(values, self.starts, self.ends), self.offsets)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values, split at text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    ends = np.flatnonzero(mask & ~continues[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)


def to_code_points(texts: pa.Array) -> RaggedArray:
    utf32_bytes = str(RaggedArray.of_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, np.int32),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


@cache
def char_classes() -> np.ndarray:
    """Return a lookup table from code point to ``CharClass``."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    marks = [
        code_point
        for code_point in range(0x10000)
        if unicodedata.category(chr(code_point))[0] == "M"
    ]
    classes = np.full(len(chars), CharClass.SYMBOL, np.uint8)
    classes[np.strings.isspace(chars)] = CharClass.SPACE
    classes[[ord(char) for char in ".,。、，"]] = CharClass.STOP
    classes[np.strings.isdecimal(chars)] = CharClass.DIGIT
    classes[marks] = CharClass.MARK
    classes[np.strings.isalpha(chars)] = CharClass.LETTER
    classes[np.strings.isalpha(chars) & np.strings.isupper(chars)] = CharClass.CAPITAL
    return classes


@cache
def char_folding() -> np.ndarray:
    """Return a lookup table from code point to 16-bit lowercase code (0 for non-word characters)."""
    classes = char_classes()
    code_points = np.arange(len(classes))
    uppercase = np.flatnonzero(classes == CharClass.CAPITAL)
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    # Fold code points above 16 bits into the surrogate range, which valid text never uses.
    codes = np.where(code_points > 0xFFFF, 0xD800 + code_points % 0x800, code_points)
    return np.where(classes >= CharClass.DIGIT, codes, 0).astype(np.uint16)


def lowercase_and_tokenize(texts: pa.Array) -> tuple[RaggedArray, Spans]:
    """Return the lowercased texts and their alphanumeric spans, indexed by code point."""
    code_points = to_code_points(texts)
    chars = char_folding().take(code_points.values)
    return RaggedArray(chars, code_points.offsets), find_runs(
        chars != 0, code_points.offsets
    )
