import hashlib
import random
import re
import string

import pytest

from bizframe.llm import privacy

SCHEMA = "doc_id long, text string, value string, row int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = {kind: [] for kind in PATTERNS}
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(x) > 255 for x in m[0].split("."))
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 8 <= len(digits) <= 15):
                continue
            spans[kind].append(f"{kind}:{m.start()}:{m.end()}")
    return tuple(map(len, spans.values())), ",".join(x for own in spans.values() for x in own)


# Numbers and addresses are made up for the test.
ODD = {1: None, 2: "", 3: "a@b.c_d@e.f x@y@z.w", 4: "é\U0001f600 x@y.zz 日本 4111 1111 1111 1111 tel +1 (555) 010-0199.", 5: "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.1",
       6: "4111-1111-1111-1111 4111-1111-1111-1112 41111111111111111111", 7: "1 2 3 4 " * 3000, 8: "9" * 9000, 9: "a" * 20000 + "@", 10: "." * 300 + "@a.b",
       11: "+1 (((((", 12: "+12345678 +1234567 +1234567890123456", 13: "a@b..c a@-.-", 14: "mail q@r.st\nnext\n q@r.st", 15: "x@y.z " * 4000,
       16: "1.2.3.4@5.6.7.8", 17: "--4111--1111"}


def test_patterns_match_a_plain_search(spark):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in ODD.items()] + [(None, "a@b.cc", "x", 1)] + [(3, ODD[3], "x", 1)], SCHEMA)
    rows = privacy.find_private(df).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        text = ODD.get(r.doc_id, "a@b.cc")
        assert ((r.n_email, r.n_ip, r.n_card, r.n_phone), r.base_spans) == expected(text), (r.doc_id, str(r)[:300])
        assert r.spans == r.base_spans
    assert privacy.find_private(df.limit(0)).collect() == []


def test_words_that_give_a_value_away(spark):
    # Names, addresses and sentences are made up for the test.
    said = ["ask {} or {}", "the page of {} is at {} now", "write to {} ( {} ) soon", "by {} with thanks , {}", "from {} : {} !"]
    rows = [(i, said[i].format("Zorblax", "zed@mail.example"), "x", 1) for i in range(5)]
    rows += [(5, "ZORBLAX wrote this, zorblaxian did not", "x", 1), (6, None, "x", 1), (7, "the page of thanks", "x", 1)]
    # Copies of one text are no evidence against its words.
    rows += [(10 + i, "quibble ask for bob@mail.example at the quuxery today", "x", 1) for i in range(9)]
    rows += [(100 + i, "ask the page to write with thanks from now soon at or by is", "x", 1) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in privacy.find_private(df).collect()}
    assert found[0].spans == "email:15:31,term:4:11" and found[0].base_spans == "email:15:31"
    assert found[5].spans == "term:0:7"
    assert all("term" not in found[i].spans for i in found if i > 5)
    clean = privacy.remove_private(df)
    assert clean.columns == df.columns and clean.count() == len(rows)
    text = {r.doc_id: r.text for r in clean.collect()}
    assert text[0] == "ask [REMOVED] or [EMAIL]" and text[5] == "[REMOVED] wrote this, zorblaxian did not"
    assert text[6] is None and text[7] == rows[7][1] and text[10] == "quibble ask for [EMAIL] at the quuxery today"


def test_a_signature_under_different_messages_gives_its_name_away(spark):
    # Names, addresses and messages are made up for the test.
    draw = random.Random(3)
    message = lambda n: " ".join(draw.choice(string.ascii_lowercase) + draw.choice(["ab", "el", "or", "un"]) for _ in range(n))
    signed = "kind regards , Jane Vandersloot <jane@mail.example>"
    rows = [(i, f"{message(40)} {signed}", "x", 1) for i in range(60)]
    rows += [(100 + i, f"{message(40)} kind regards , jane", "x", 1) for i in range(200)]
    # One text with a word changed here and there is a single piece of evidence.
    base = message(60).split()
    for i in range(80):
        changed = list(base)
        changed[draw.randrange(60)] = f"w{i}"
        rows.append((400 + i, " ".join(changed) + " Quibbleton <q@mail.example>", "x", 1))
    df = spark.createDataFrame(rows, SCHEMA)
    text = {r.doc_id: r.text for r in privacy.remove_private(df).collect()}
    assert all(text[i].endswith("kind regards , Jane [REMOVED] <[EMAIL]>") for i in range(60))
    assert all(text[100 + i] == rows[60 + i][1] for i in range(200))
    assert all(text[400 + i].endswith("Quibbleton <[EMAIL]>") for i in range(80))


def test_removal_leaves_nothing_to_find(spark):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in ODD.items()], SCHEMA)
    left = privacy.find_private(privacy.remove_private(df)).collect()
    assert len(left) == len(ODD) and all(r.base_spans == "" for r in left)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = dict(spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = privacy.find_private_job(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(docs)
    for r in rows:
        counts, spans = expected(docs[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == counts
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert r.spans.startswith(spans)
