"""Words of whole Arrow string columns as hashes, without a Python loop per text.

The texts of a batch lie end to end in one byte buffer.  Word boundaries come
from a table over the 256 byte values (every byte of a non-ASCII character
counts as a word byte), and the hash of any byte range is a difference of
prefix sums, so the cost per byte is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte ranges of one step: bounds the temporary arrays (about 40 bytes each).
STEP_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of word bytes: all but the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first:last + 1] = False
    return table


# Words between white space.
SPACED = _separators((0x09, 0x0D), (0x20, 0x20))
# Words of ASCII letters, digits and non-ASCII characters.
LETTERS = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < length:
        steps = np.full(length, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; the ranges are ascending and disjoint."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + STEP_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        powers, inverses = _tables(max(high - low + 1, STEP_BYTES))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers[:high - low],
                  out=sums[1:])
        first, last = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)
        i = j
    return mix(out)


@dataclass
class Texts:
    """Texts of one slice: their bytes end to end, and where each begins."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def lower_ascii(self) -> Texts:
        upper = (self.data >= 65) & (self.data <= 90)
        return Texts(self.rows, self.data + upper.astype(np.uint8) * np.uint8(32), self.offsets)

    def word_ranges(self, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each word; no word spans two texts."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = word_bytes[self.data]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before = np.concatenate(([False], inside[:-1]))
        before[cuts] = False
        after = np.concatenate((inside[1:], [False]))
        after[cuts - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """For ranges that begin at ``starts``: the index of each text's first one, and the end."""
        return np.searchsorted(starts, self.offsets, "left")

    def word_hashes(self, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, and the bounds of each text's words among them."""
        starts, ends = self.word_ranges(word_bytes)
        return range_hashes(self.data, starts, ends), self.bounds(starts)


def slices(column: pa.Array, step_bytes: int = 1 << 23, step_rows: int = 1 << 13) -> Iterator[Texts]:
    """The column in runs of rows, each of at most ``step_rows`` rows and, unless
    one text is longer, ``step_bytes`` bytes; null reads as empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + step_bytes, "right")) - 1)
        j = min(j, i + step_rows)
        yield Texts(slice(i, j), raw[ends[i]:ends[j]], ends[i:j + 1] - ends[i])
        i = j


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, in order, and the bounds per text.

    A text with fewer words gives one hash of its whole sequence, one without
    words gives none.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size)
    out_bounds = np.concatenate(([0], np.cumsum(full + short)))
    out = np.empty(out_bounds[-1], np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    if full.any():
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * factors[k]
        text = np.repeat(np.arange(len(counts)), full)
        at = np.arange(len(text)) - np.repeat(np.cumsum(full) - full, full)
        out[out_bounds[text] + at] = runs[bounds[text] + at]
    for text in np.flatnonzero(short):
        own = words[bounds[text]:bounds[text + 1]]
        out[out_bounds[text]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), out_bounds


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text, ascending, and their bounds.

    The text's place in its slice takes the upper 13 bits of the sort key, so
    51 bits of each hash remain.
    """
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort(text << np.uint64(51) | hashes >> np.uint64(13))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    # The end of all texts has no key of its own: its place may need a 14th bit.
    starts = np.searchsorted(keys, np.arange(len(bounds) - 1, dtype=np.uint64) << np.uint64(51))
    return keys & np.uint64((1 << 51) - 1), np.append(starts, len(keys))


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values (zero where it has none); integers wrap around."""
    sums = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
