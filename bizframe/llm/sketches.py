"""Similarity sketches of shingle sets, filled in rounds of hashed bins.

Every round throws each element of a set into one bin with a value; a bin
keeps the smallest (round, value) it gets.  The first ``bins`` rounds choose
bins at random, the next ``bins`` rounds aim all elements at one bin each, so
every bin fills after at most ``2 * bins`` rounds.  Two sets agree in a bin
with probability equal to their Jaccard similarity, and the number of agreeing
bins is as concentrated as with independent hash functions, while a set larger
than a few times ``bins`` needs a single pass.
"""

from __future__ import annotations

import numpy as np

from bizframe.llm.words import mix


def fill_bins(elements: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """Sketch of each set as a row of ``bins`` values.

    ``elements`` holds the sets end to end (repeats do no harm), ``bounds`` the
    first element of each set and the end.  An empty set has a row of zeros.
    ``bins`` may be 32768 at most, so that a round's number fits into 16 bits.
    """
    counts = np.diff(bounds)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(len(counts) * bins, empty, np.uint64)
    rows = np.repeat(np.arange(len(counts)) * bins, counts)
    open_sets = counts > 0
    for turn in range(2 * bins):
        h = mix(elements + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        at = rows + ((h & np.uint64(0xFFFF)).astype(np.int64) % bins if turn < bins else turn - bins)
        np.minimum.at(sketch, at, np.uint64(turn) << np.uint64(48) | h >> np.uint64(16))
        still = open_sets & (sketch.reshape(-1, bins) == empty).any(axis=1)
        if not still.any():
            break
        if still.sum() < open_sets.sum():
            keep = np.repeat(still, counts)
            elements, rows = elements[keep], rows[keep]
            counts = np.where(still, counts, 0)
            open_sets = still
    sketch = sketch.reshape(-1, bins)
    sketch[np.diff(bounds) == 0] = 0
    return sketch


def band_hashes(sketch: np.ndarray, rows: int) -> np.ndarray:
    """Hash of every ``rows`` neighbouring bins: equal where two sets agree in all of them."""
    bands = sketch.reshape(len(sketch), sketch.shape[1] // rows, rows)
    out = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(sketch), 1))
    for k in range(rows):
        out = mix(out + bands[:, :, k] + np.uint64(k + 1))
    return out
