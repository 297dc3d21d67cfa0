"""Words, windows and hashes of UTF-8 text as numpy arrays.

A word is a longest run of bytes other than space, tab, LF, VT, FF and CR.
Hashes are 64 bits wide and equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = " \t\n\r\x0b\x0c"
#: The same characters as a Java regular expression's class members.
WHITESPACE_CLASS = r"\x20\x09-\x0D"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITESPACE.encode())] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = mix(np.arange(300, 300 + 65536, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_bytes(text: str | bytes | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for null."""
    if text is None:
        return np.empty(0, np.uint8)
    return np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word: its bytes weighted by their place in the word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    letters = data[~IS_SPACE[data]]
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return mix(np.add.reduceat(_BYTE[letters] * _PLACE[place & 0xFFFF], first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _PLACE[k]
    return mix(total)


def texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """The column's texts as bytes, one at a time; nulls are empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""
