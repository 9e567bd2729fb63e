"""Word and n-gram hashes of whole text columns, computed on Arrow buffers with numpy.

Texts are read as UTF-8 bytes with A-Z lower-cased.  A word is a run of bytes
outside a separator class; since UTF-8 never uses ASCII bytes inside other
characters, a class of ASCII separators splits characters correctly.  Words and
n-grams are identified by 64-bit hashes that are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators ``[\x20\x09-\x0D]``: words are runs of anything but white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Separators ``[\x00-\x2F\x3A-\x60\x7B-\x7F]``: words are runs of digits, letters and non-ASCII characters.
PUNCTUATION = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < size``."""
    out = np.ones(size, np.uint64)
    out[1:] = base
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``: ``(bytes, offsets)``; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of all words and the bytes after their last ones; no word crosses a row."""
    inside = ~separators[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1] | breaks[1:-1])))
    return starts, np.flatnonzero(inside & np.concatenate((~inside[1:] | breaks[1:-1], [True]))) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span."""
    size = 1 << max(18, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, size)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: all words in order; row ``i`` has the words ``bounds[i]:bounds[i + 1]``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, separators)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row; a row of fewer words, but not none, has one run."""
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    index = np.arange(len(words))
    first = np.repeat(bounds[:-1], counts)
    starts = index[(index + size <= last) | (index == first)]
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for k in range(size):
        word = padded[starts + k]
        word[starts + k >= last[starts]] = 0
        total = mix(total + word + np.uint64(k + 1))
    return total, np.searchsorted(starts, bounds)
