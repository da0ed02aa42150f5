"""The language model: exact base counts, a proper distribution, and held-out perplexity."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizframe.llm import language_model as lm


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall("[^\\x20\\x09-\\x0D]+", lower), None]


def test_base_is_exact_and_held_out_perplexity_falls(spark, sf_small, monkeypatch):
    monkeypatch.setattr(lm, "BATCH_BYTES", 200_000)
    monkeypatch.setattr(lm, "FAN_IN", 3)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "WORD"), (-3, "WORD"), (-4, " a\x00b \u00c9t\u00e9 ")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(odd)
    got = lm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    texts = [(r.doc_id, words_of(r.text)) for r in docs.collect()]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, ws in texts if not held_out(i) for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((i, held_out(i), len(ws), sum(w in counts for w in ws), total,
                       sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)) for i, ws in texts)
    assert [tuple(r)[:5] for r in sorted(got)] == [e[:5] for e in expected]
    assert [r.base_score for r in sorted(got)] == pytest.approx([e[5] for e in expected])
    out = [r for r in got if r.held_out]
    assert sum(r.score for r in out) / sum(r.n_tokens for r in out) > sum(r.base_score for r in out) / sum(r.n_tokens for r in out) + 0.2


def test_chances_add_up_to_one():
    random = np.random.default_rng(3)
    contexts = np.concatenate((random.integers(0, lm.CONTEXTS, 12), [5 << lm.LAST_SHIFT | 1, 5 << lm.LAST_SHIFT | 2])).astype(np.uint64)
    names = np.arange(1, 31, dtype=np.uint64) << np.uint64(lm.CONTEXT_BITS)
    keys = np.unique(random.choice(names, 300) | random.choice(contexts, 300))
    part = lm.Part(keys, random.integers(1, 40, len(keys)))
    def totals():
        used, customers, tables = part.totals()
        all_ = np.zeros((2, lm.RESTAURANTS))
        all_[:, used] = customers, tables
        return lm.Totals(*all_, (700, 600, 500), 30)
    part.seat_all(totals(), random)
    row = {"learned": lm.postings.pack_ascending(part.keys), "learned_counts": lm.postings.pack(part.counts)}
    row |= {f"tables_{i}": lm.postings.pack(t.astype(np.float32)) for i, t in enumerate(part.tables)}
    look_up = lm._scores(totals())(row)
    unknown = np.uint64(77 << lm.CONTEXT_BITS)
    for context in [*contexts, np.uint64(99)]:
        known, _, score = look_up(np.append(names, unknown) | context)
        assert known.sum() == len(np.unique(keys >> np.uint64(lm.CONTEXT_BITS)))
        assert (10 ** score)[:-1].sum() + (10 ** score)[-1] == pytest.approx(1, abs=1e-4)


def test_seating_follows_the_exact_distribution():
    """Tables of three customers of one dish against the probabilities of all seatings."""
    d, weight, n = 512 / 1024, 0.4, 40_000
    chances = {1: (1 - d) * (2 - d), 2: 3 * weight * (1 - d), 3: weight * weight}
    expected = sum(t * p for t, p in chances.items()) / sum(chances.values())
    assert lm.seat(np.full(n, 3), np.full(n, weight), 512, np.random.default_rng(1)).mean() == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("discount", [300, 512, 870])
@pytest.mark.parametrize("weight", [0.3, 8.0, 60.0, 700.0])
def test_every_customer_of_a_frequent_dish_is_seated_anew(discount, weight):
    """Mean and spread of the tables of 2,000 customers against the sums over all their seatings."""
    n, d = 2000, discount / 1024
    at, logs = np.arange(1, n + 1), np.full(n + 1, -np.inf)
    logs[1] = math.log(weight)
    for k in range(1, n):
        joined = np.log(np.maximum(k - d * at, 1e-300)) + logs[1:]
        logs[1:] = np.logaddexp(joined, logs[:-1] + math.log(weight))
    chances = np.exp(logs[1:] - logs.max())
    chances /= chances.sum()
    mean = (chances * at).sum()
    spread = math.sqrt((chances * (at - mean) ** 2).sum())
    got = lm.seat(np.full(4000, n), np.full(4000, weight), discount, np.random.default_rng(5))
    assert got.mean() == pytest.approx(mean, rel=0.02)
    assert got.std() * math.sqrt(lm.SAMPLES) == pytest.approx(spread, rel=0.1)


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert lm.score_texts(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    row, = lm.score_texts(spark.createDataFrame([(1, "some words")], schema), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0
