import re

import pytest

from bizframe.llm.near_duplicates import near_duplicates, near_duplicates_job

SCHEMA = "doc_id long, text string, component_id string, id long"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_odd_rows_and_chains(spark):
    base = [f"w{i}" for i in range(120)]
    texts = {50: " ".join(base), 7: " ".join(base).upper(), 8: None, 9: "", 10: " \n\t", 11: "one", 12: "ONE", 13: "one two",
             14: "café Été x", 15: "café été x", 20: " ".join(base * 300)}
    # each differs from the one before in two more words, so the ends are linked only through the middle
    for k in range(1, 8):
        changed = list(base)
        for i in range(k):
            changed[10 * i] = f"x{i}"
        texts[100 + k] = " ".join(changed)
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    df = spark.createDataFrame([*rows, rows[0], (None, "one", "clash", 1)], SCHEMA)
    for size, percent in ((3, 85), (5, 80)):
        assert found(near_duplicates(df, shingle_words=size, percent=percent)) == expected(texts, size, percent)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_all_pairs(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    assert found(near_duplicates_job(spark, f"{data_root}/{folder}")) == expected(dict(docs), 3, 85)
