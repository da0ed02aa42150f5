import numpy as np
import pyarrow as pa

from bizframe.llm import words


def test_distinct_hashes_of_a_full_slice():
    texts = [f"a b{i} a" for i in range(10000)]
    sizes = []
    for part in words.slices(pa.array(texts)):
        hashes, bounds = words.distinct_per_text(*part.word_hashes())
        sizes.append(len(bounds) - 1)
        assert (np.diff(bounds) == 2).all() and bounds[-1] == len(hashes)
    assert sizes == [8192, 1808]
