import re
from collections import Counter

import pytest

from bizframe.llm import rules

SYMBOLS = "#*$%&|<>"


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in SYMBOLS), len(lines),
            len(lines) - len(set(lines)), len(covered), len(re.findall("[A-Za-z]", text)), len(re.findall("[A-Z]", text)),
            sum(bool(re.search(r"[A-Za-z]|[^\x00-\x7f]", w)) for w in words))


ODD = [None, "", "\n\n \n", "a b c a b c", "a a a a", "a b\na b\n\na b\n", "x\r\nx\r\nx", "été 日本 ### |",
       "\x00 \x1c y \x85", "one two", "word " * 5000, "same line\n" * 300, "A B C D", "tail\n", "\nhead"]


def test_measurements_match_a_plain_count(spark):
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)] + [(None, "a b", 5)], "doc_id long, text string, n_words int")
    got = {r[0]: tuple(r[1:]) for r in rules.measure(df).collect()}
    assert got == {i: measured(t) for i, t in enumerate(ODD)} | {None: measured("a b")}
    assert rules.measure(df.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = dict(spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = rules.quality_rules_job(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, chars, symbols, _, repeated_lines, repeated, *_ = measured(docs[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, repeated_lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.base_failed and r.kept)


def test_verdicts_agree_with_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    kept = rules.quality_rules_job(spark, f"{data_root}/sf0.1").where("NOT base_failed")
    by_quality = {0: [], 1: []}
    for r in kept.join(labels, "doc_id").select("quality", "kept").collect():
        by_quality[r.quality].append(r.kept)
    share = {quality: sum(own) / len(own) for quality, own in by_quality.items()}
    assert share[1] > 0.995 and share[0] < 0.2, share


def test_ablations_count_what_only_one_rule_rejects(spark):
    n = len(rules.RULES)
    rows = [(1,), (1,), (3,), (2,), (0,), (4,), (1 << n - 1,)]
    got = {r.rule: (r.failing, r.only_this) for r in rules.ablations(spark.createDataFrame(rows, "failed long"), "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)}
