import os
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from bizframe.llm import packing

SCHEMA = "doc_id long, text string, length string, piece int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, rows, path, window=4096):
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == {d[0] for d in docs}
    for doc_id, text in docs:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            part = ids[at:at + r.length]
            assert (r.start, r.doc_tokens, len(part)) == (at, len(ids), r.length)
            assert r.ids_crc32 == zlib.crc32(array("I", part).tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
    return sum(r.length for r in rows) / (window * len(by_sequence))


ODD = [None, "", " \n", "It's Café's ÉtÉ é İstanbul ΣΣ ßẞ", "a<|endoftext|>b <|ENDOFTEXT|>", "x.y, z., 12 3a",
       "日本語 \U0001f600 \x00 a b \x1c \x85", "don't DON'T we'll", "word " * 9000, "k" * 3000, "ªµ ǅ ŉ", "fiﬁ Ω K"]


def test_odd_texts(spark, path):
    docs = list(enumerate(ODD))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)
    check(docs, packing.pack_documents(df, path).collect(), path)
    rows = packing.pack_documents(df, path, window=64, with_ids=True).collect()
    check(docs, rows, path, 64)
    assert all(zlib.crc32(array("I", r.ids).tobytes()) == r.ids_crc32 for r in rows)
    repeated = packing.pack_documents(df.union(df).union(spark.createDataFrame([(None, "a", "x", 1)], SCHEMA)), path)
    assert repeated.count() == 2 * packing.pack_documents(df, path).count() + 1
    assert packing.pack_documents(df.limit(0), path).collect() == []


def test_words_are_learned_again_after_forgetting(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    known = packing.WordIds(path)
    tokenizer = Tokenizer.from_file(path)
    import pyarrow as pa
    for text in ("a b c", "d e f g h i j", "a b z", ""):
        ids, bounds = known.of(next(packing.words.slices(pa.array([text]))))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and bounds.tolist() == [0, len(ids)]


def test_best_fit_matches_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 64, 700)
    sequence, offset = packing.best_fit(lengths, 64)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        assert 64 - offset[i] == (min(fits) if fits else 64)
        if fits:
            room.remove(min(fits))
        room.append(64 - offset[i] - lengths[i])
    assert len(room) == len(set(sequence.tolist()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder, path):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    filled = check([tuple(d) for d in docs], packing.pack_documents_job(spark, f"{data_root}/{folder}").collect(), path)
    assert filled > 0.98


def test_a_tokenizer_that_joins_words_is_refused():
    folder = os.environ["TOKENIZER_DIR"]
    packing.WordIds(f"{folder}/word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte_bpe_50k"):
        packing.WordIds(f"{folder}/byte_bpe_50k.json")
