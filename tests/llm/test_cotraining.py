import random

import pytest

from bizframe.llm import cotraining

SCHEMA = "doc_id long, text string, source string, lang string, score string, good int"


def corpus(n, seed):
    """Invented pages: bad ones are full of marks or hold one of a few bad words."""
    rng, docs, labels = random.Random(seed), [], []
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 200))]
        kind = i % 5
        if kind == 0:
            words = [w + "###" for w in words]
        elif kind == 1:
            words.insert(rng.randrange(50), rng.choice(["zzbad", "yyworse", "xxworst"]))
        docs.append((i, " ".join(words), f"s{i % 7}", None if i % 11 == 0 else "en", "x", 1))
        labels.append((i, kind > 1))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = corpus(2500, 1)
    docs += [(5000, None, None, None, "x", 1), (5001, "", "s1", "en", "x", 1), (5002, "word " * 30000, "s1", "en", "x", 1), (None, "a", "s", "en", "x", 1)]
    df = spark.createDataFrame([*docs, docs[0]], SCHEMA).repartition(3)
    known = spark.createDataFrame([*labels[:1500], labels[3], (None, True), (2400, None), (9999, True)], "doc_id long, good boolean")
    model = cotraining.train(df, known)
    rows = cotraining.score(df, model).collect()
    assert len(rows) == len(docs) + 1 and all(0 <= r.score <= 1 for r in rows)
    wanted = dict(labels[1500:])
    right = [wanted[r.doc_id] == (r.score >= 0.5) for r in rows if r.doc_id in wanted]
    assert sum(right) > 0.97 * len(right)
    kept = cotraining.keep_good(df, model)
    assert kept.schema == df.schema and kept.count() == sum(r.score >= 0.5 for r in rows)


def test_without_usable_labels_everything_is_kept(spark):
    df = spark.createDataFrame(corpus(20, 2)[0], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, good boolean")
    model = cotraining.train(df, none)
    assert {r.score for r in cotraining.score(df, model).collect()} == {0.5}
    assert cotraining.keep_good(df, model).count() == 20
    assert cotraining.score(df.limit(0), cotraining.train(df.limit(0), none)).collect() == []


@pytest.mark.parametrize("folder, toxic", [("sf0.1", 0.2), ("odd", 0.5)])
def test_agrees_with_labels(spark, data_root, folder, toxic):
    labels = spark.read.parquet(f"{data_root}/{folder}/labels.parquet")
    rows = cotraining.score_documents_job(spark, f"{data_root}/{folder}").join(labels, "doc_id").collect()
    share = lambda own: sum(own) / len(own)
    assert share([r.kept for r in rows if r.quality == 1 and not r.toxic]) > 0.97
    assert share([r.kept for r in rows if r.quality == 0]) < 0.1
    assert share([r.kept for r in rows if r.toxic]) < toxic
