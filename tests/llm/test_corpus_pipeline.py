import sys
from collections import defaultdict
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline as pipeline
from bizframe.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def steps(spark, data_root):
    docs, out = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), []
    for name, stage in pipeline.STAGES:
        after = pipeline.materialize(stage(spark, docs, f"{data_root}/sf0.01"), "test-stage")
        out.append((docs, after))
        docs = after
    return out


def test_columns_and_decisions(spark, steps, data_root):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    ids = lambda df: [r.doc_id for r in df.select("doc_id").collect()]
    (raw, good), (_, single), (_, private), (_, mixed), (_, packed) = steps
    assert all(after.schema == raw.schema for _, after in steps[:-1])
    clean = {i for i in ids(raw) if i in labels and labels[i].quality and not labels[i].toxic}
    assert len(clean & set(ids(good))) > 0.97 * len(clean)
    groups = {r.doc_id: r.kept for r in pipeline.near_duplicates.near_duplicates(good).collect()}
    assert sorted(ids(single)) == sorted(i for i, kept in groups.items() if kept)
    assert sorted(ids(private)) == sorted(ids(single))
    assert private.where("text rlike '[a-z0-9]@[a-z0-9]'").count() == 0
    taken = defaultdict(int)
    for i in ids(mixed):
        taken[i] += 1
    wanted = {r.doc_id: r.copies for r in mixing.mix_sources(private).collect() if r.copies}
    assert taken == wanted
    tokens = defaultdict(int)
    for r in packed.select("doc_id", "length", "doc_tokens", "ids").collect():
        assert len(r.ids) == r.length
        tokens[r.doc_id] += r.length / r.doc_tokens
    assert {i: round(n) for i, n in tokens.items()} == taken


def test_odd_and_empty_rows_pass_every_stage(spark, data_root):
    words = " ".join(f"word{i}" for i in range(80))
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, words, "en", "a", 1), (3, words, "en", "b", 1),
            (3, words, "en", "b", 1), (4, words + " more", "en", "b", 1), (5, "long " * 20000, "en", "b", 1)]
    for docs in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        for _, stage in pipeline.STAGES:
            assert stage(spark, docs, f"{data_root}/sf0.001").count() >= 0
    single = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), data_root)
    assert sorted(str(r.doc_id) for r in single.collect()) == ["1", "2", "3", "5", "None"]


def test_further_columns_may_have_any_name(spark, data_root):
    # Names, addresses and sentences are made up for the test.
    said = ["ask {} or {} at noon", "the page of {} is now at {} again", "write to {} ( {} ) soon", "by {} with thanks , {} as ever"]
    rows = [(i, said[i].format("Zorblax", "zed@mail.example"), "en", "a", 1) for i in range(4)]
    rows += [(10 + i, f"the page {i} of thanks is at noon , ask or write soon", "en", "b", 1) for i in range(30)]
    names = ["_id", "id", "_digest", "digest", "terms", "_terms", "doc", "copies", "_copies", "row", "value", "size", "good", "_good", "kept",
             "component_id", "col", "taken_id"]
    docs = spark.createDataFrame([(*r, *names) for r in rows], SCHEMA + "".join(f", {n} string" for n in names))
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, f"{data_root}/sf0.001")
        assert after.columns == docs.columns
        assert all(tuple(r)[5:] == tuple(names) for r in after.collect())
    assert pipeline.pack_sequences(spark, docs, data_root).count() == len(rows)
    assert "Zorblax" not in str(pipeline.remove_personal_data(spark, docs, data_root).collect())
