"""Token alignment against whole-text encoding and plain counting."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from bizframe.llm import alignment

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(PATHS[0]), reason="TOKENIZER_DIR names no folder with tokenizers")

# Made up for the test: spaces of all kinds, strings of special tokens, other scripts.
TEXTS = ["Plain words, and more words.", "a", " lead", "trail ", "two  spaces   here", "line\nbreak\r\n\ttab \n x", "<|endoftext|> <s> </s> <0x41> |",
         "na\u00efve caf\u00e9 \u4f60\u597d \U0001f600 \uff41", "under\u2581score", "", None, " ", "\x00 nul", "it's 12,345.67 o'clock I'll", "a\u00a0b \u3000 c", "x" * 5000]


def token_ends(lengths):
    at, out = 0, []
    for n in lengths:
        at += n
        out.append(at)
    return out


def by_plain_counting(texts):
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append(([], [], [], []))
            continue
        ends_a, ends_b = token_ends(map(len, bytes_a)), token_ends(map(len, bytes_b))
        links = [(x, y) for x, e in zip(ids_a, ends_a) for y, f in zip(ids_b, ends_b) if e == f] if len(text) < 200 else \
            [(x, ids_b[ends_b.index(e)]) for x, e in zip(ids_a, ends_a) if e in ends_b]
        groups, start = [], 0
        for cut in [e for e in ends_a if e in ends_b]:
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= cut) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            start = cut
        found.append((ids_a, ids_b, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(ids_a), len(ids_b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for ids_a, ids_b, groups, links in found]


def test_equals_plain_counting(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_BYTES", 5000)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    texts = TEXTS * 2 + [r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").where("length(text) < 3000").limit(60).collect()]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, batch int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(df, *PATHS).collect()}
    assert [got[i] for i in range(len(texts))] == by_plain_counting(texts)


def test_byte_level_alphabet_matches_the_decoder():
    alphabet = alignment.byte_level_alphabet()
    assert sorted(alphabet.values()) == list(range(256))
    assert decoders.ByteLevel().decode([c for c, b in alphabet.items() if b < 128]) == "".join(chr(b) for b in alphabet.values() if b < 128)


def test_empty_table_and_texts_without_tokens(spark):
    schema = "doc_id long, text string"
    assert alignment.align(spark.createDataFrame([], schema), *PATHS).count() == 0
    rows = alignment.align(spark.createDataFrame([(None, None), (1, ""), (1, "")], schema), *PATHS).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, *[0] * 6, "")] * 2 + [(None, *[0] * 6, "")]
