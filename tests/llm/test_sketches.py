import math

import numpy as np

from bizframe.llm import sketches


def test_small_sets_of_half_similarity_share_a_band():
    rng = np.random.default_rng(5)
    bands = math.ceil(math.log(1e-5) / math.log(1 - 0.5 ** 4))
    # Two sets of 21 with 14 elements in common: more rounds than 256 until all bins are full.
    draw = rng.integers(0, 1 << 63, (400, 28), dtype=np.uint64)
    bounds = np.arange(401) * 21
    one = sketches.band_hashes(sketches.fill_bins(draw[:, :21].ravel(), bounds, bands * 4), 4)
    other = sketches.band_hashes(sketches.fill_bins(draw[:, 7:].ravel(), bounds, bands * 4), 4)
    assert (one == other).any(axis=1).all()
