"""Reduce blocks of texts to their lower-case words, in any script, inside a task."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    run_offsets,
)

SPACE = ord(" ")
# From here on lie the East Asian scripts, in which spaces do not mark the words.
FIRST_CJK_CODE_POINT = 0x2E80
_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_NATIVE_UTF32 = "utf-32-le" if sys.byteorder == "little" else "utf-32-be"
_COMBINING_MARKS = np.array(
    [
        point
        for point in range(0x20000)
        if unicodedata.category(chr(point)) in ("Mn", "Mc")
    ],
    np.uint32,
)
_ASCII_LOWERCASE = np.array(
    [ord(chr(point).lower()) for point in range(128)], np.uint32
)


def to_code_points(texts: pa.Array) -> np.ndarray:
    """The characters of valid texts, one text after the other."""
    return np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode(_NATIVE_UTF32), np.uint32
    )


def _normalize_code_points(
    points: np.ndarray, is_wanted: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The code points in lower case, with spaces for all but the wanted ones and the combining marks on them."""
    table = (
        np.where(is_wanted(_ASCII_LOWERCASE.view("U1")), _ASCII_LOWERCASE, SPACE)
        .astype(np.uint8)
        .tobytes()
        .ljust(256)
    )
    reduced = np.frombuffer(
        points.astype(np.uint8).tobytes().translate(table), np.uint8
    ).astype(np.uint32)
    others = np.flatnonzero(points >= len(_ASCII_LOWERCASE))
    lowered = to_code_points(
        pc.utf8_lower(pa.array([decode_code_points(points.take(others))]))
    )
    reduced[others] = np.where(is_wanted(lowered.view("U1")), lowered, SPACE)

    unwanted = others[reduced.take(others) == SPACE]
    marks = unwanted[np.isin(points.take(unwanted), _COMBINING_MARKS, kind="table")]
    runs = run_offsets(marks - np.arange(len(marks)))
    attached = marks[np.repeat(reduced[marks[runs[:-1]] - 1] != SPACE, np.diff(runs))]
    reduced[attached] = points[attached]
    return reduced


def normalize(
    texts: pa.Array, is_wanted: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The code points and offsets of valid, non-null texts, rewritten as " first second ".

    A word is a run of characters that pass `is_wanted`, such as `np.strings.isalpha`, with their combining marks:
    in many scripts these are the vowels. A text without a word is " ".
    """
    padded = pc.binary_join_element_wise("", texts, "", " ")
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    points = _normalize_code_points(to_code_points(padded), is_wanted)
    in_word = points != SPACE
    keep = in_word.copy()
    keep[1:] |= in_word[:-1]
    keep[offsets[:-1]] = True
    return points[keep], offsets - np.searchsorted(np.flatnonzero(~keep), offsets)


def decode_code_points(points: np.ndarray) -> str:
    """Code points as text."""
    return str(points, _NATIVE_UTF32)


def hash_words(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of normalised texts, with offsets. An East Asian character counts as a word."""
    follows_space = (points[:-1] == SPACE) & (points[1:] != SPACE)
    starts = np.flatnonzero(follows_space | (points[1:] >= FIRST_CJK_CODE_POINT)) + 1
    # A polynomial in the characters, to which spaces add nothing, divided by the power at which the word starts.
    terms = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(points)))
    terms *= points ^ SPACE
    gaps = np.diff(starts, prepend=0)
    inverse_powers = np.cumprod(np.broadcast_to(_INVERSE_GOLDEN, gaps.max(initial=0)))
    hashes = np.add.reduceat(terms, starts) * np.cumprod(inverse_powers[gaps - 1])
    return mix64(hashes), np.searchsorted(starts, offsets)
