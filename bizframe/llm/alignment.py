"""Align the tokens of two tokenizers and count which ids end together.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, the
text falls into groups, and the last tokens of a group are linked.  How often an
id pair is linked is counted over all documents by external runs: every batch
writes its pair-document records, sorted and compressed, to one run for each part
of the second tokenizer's ids; a heap merges the runs of a part, so that all
records of a pair meet in order and each second id's most frequent partner is
known when its pairs have passed; then the counts stream back to the documents.

Neither vocabulary merges across a single space between two other characters, so
each distinct stretch between such spaces is encoded once per batch.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from bizframe.llm import postings, words
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

# Text of one batch; its tokens and links take about 20 times as much memory.
BATCH_BYTES = 1 << 23
# Runs that one heap merges at once.
FAN_IN = 128
# Stretches of text encoded in one call, in characters.
CALL_CHARACTERS = 1 << 20

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_ACROSS_WORDS = re.compile("[^▁]▁")


def byte_level_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a sentence-piece model with byte fallback (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        alphabet = byte_level_alphabet()
        tokens = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        self.bytes_a = [bytes(alphabet.get(c, 0) for c in t) for t in tokens]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.by_words = not any(map(_ACROSS_WORDS.search, pieces))
        # Ids as text, with the sign that follows: within a side, at the end of side A, at the end of the group.
        self.text_a = [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"]
        self.text_b = [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;"]

    def stretches(self, text: str) -> list[str]:
        """The text in parts that both tokenizers cut on their own; a space precedes each."""
        return _BETWEEN_WORDS.split(text) if self.by_words else [text]

    def encode(self, texts: list[str]) -> Aligned:
        ids_a, ids_b = [], []
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < CALL_CHARACTERS:
                size += len(texts[end]) + 1
                end += 1
            part = texts[start:end]
            ids_a += [e.ids for e in self.a.encode_batch_fast([" " + t for t in part], add_special_tokens=False)]
            ids_b += self.b.encode(part, num_threads=1)
            start = end
        return Aligned(self, texts, ids_a, ids_b)


class Aligned:
    """Texts (each after a space) with their tokens, groups and links, end to end."""

    def __init__(self, aligner: Aligner, texts: list[str], ids_a: list[list[int]], ids_b: list[list[int]]):
        # Texts that a tokenizer does not give back byte by byte have no tokens.
        self.whole = np.ones(len(texts), bool)
        for i, (text, a, b) in enumerate(zip(texts, ids_a, ids_b)):
            wanted = b" " + text.encode()
            if b"".join([aligner.bytes_a[x] for x in a]) != wanted or b"".join([aligner.bytes_b[x] for x in b]) != wanted:
                self.whole[i] = False
                ids_a[i] = ids_b[i] = []
        self.n_a, self.n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (ids_a, ids_b))
        a, b = (np.fromiter((i for ids in x for i in ids), np.int64, int(n.sum())) for x, n in ((ids_a, self.n_a), (ids_b, self.n_b)))
        end_a, end_b = np.cumsum(aligner.length_a[a]), np.cumsum(aligner.length_b[b])
        _, last_a, last_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        self.links = b[last_b].astype(np.uint64) << np.uint64(32) | a[last_a].astype(np.uint64)
        bounds = np.concatenate(([0], np.cumsum(self.n_a)))
        self.link_bounds = np.searchsorted(last_a, bounds)
        self.n_groups = np.diff(self.link_bounds)

        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a] = closes_b[last_b] = 1
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        table = aligner.text_a + aligner.text_b
        codes = np.concatenate((2 * a + closes_a, len(aligner.text_a) + 2 * b + closes_b))[order]
        shown = [table[c] for c in codes.tolist()]
        ends = np.concatenate(([0], np.cumsum(self.n_a + self.n_b))).tolist()
        self.groups = ["".join(shown[i:j]) for i, j in zip(ends, ends[1:])]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*paths: str) -> Aligner:
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def encoded(docs: DataFrame, path_a: str, path_b: str, parts: int) -> DataFrame:
    """One row for each row of ``docs`` (id, text) and, with a ``part``, the runs of its links."""
    counts = ["n_a", "n_b", "n_groups"]
    fields = T._parse_datatype_string(f"{', '.join(f'{c} long' for c in counts)}, groups_sha256 string, place int, {postings.RUN_FIELDS}")
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType), *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        aligner, numbers = _aligner(path_a, path_b), postings.batch_numbers()
        kinds = to_arrow_schema(schema)
        for batch in batches:
            for texts in words.slices(batch.column("text"), BATCH_BYTES):
                column = batch.column("text").slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                known: dict[str, int] = {}
                which = [np.fromiter((known.setdefault(s, len(known)) for s in aligner.stretches(t)), np.int64) if t else
                         np.zeros(0, np.int64) for t in column.to_pylist()]
                found = aligner.encode(list(known))
                which = [w if found.whole[w].all() else w[:0] for w in which]
                flat, sizes = np.concatenate(which), np.array([len(w) for w in which])
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                number = next(numbers)
                groups = ["".join([found.groups[i] for i in w.tolist()])[:-1] for w in which]
                rows = {"id": batch.column("id").slice(texts.rows.start, len(column)), "batch": pa.array(np.full(len(column), number)),
                        "place": pa.array(np.arange(len(column), dtype=np.int32)),
                        "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups])}
                rows |= {c: pa.array(words.sums_per_text(getattr(found, c)[flat], bounds)) for c in counts}
                n = found.n_groups[flat]
                links = found.links[np.repeat(found.link_bounds[flat] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                document = np.repeat(np.repeat(np.arange(len(which)), sizes), n)
                runs = postings.write_runs(number, links, document, lambda keys: (words.mix(keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int32))
                for part in (pa.RecordBatch.from_pydict(rows), runs):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(f.name) if f.name in part.schema.names else pa.nulls(part.num_rows, f.type) for f in kinds], kinds.names)

    return docs.mapInArrow(run, schema)


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of (pairs in order, counts) into one."""
    records = heapq.merge(*(zip(pairs.tolist(), counts.tolist()) for pairs, counts in runs))
    totals = [(pair, sum(map(itemgetter(1), group))) for pair, group in groupby(records, itemgetter(0))]
    pairs, counts = zip(*totals) if totals else ((), ())
    return np.array(pairs, np.uint64), np.array(counts, np.int64)


def count_pairs(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Pairs, their counts, and whether a count is the highest of its B id."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for run in runs:
        held.append(run)
        if len(held) == FAN_IN:
            held = [merge(held)]
    pairs, counts = merge(held)
    side = pairs >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], side[1:] != side[:-1])))
    highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(side)))
    yield postings.pack_ascending(pairs), postings.pack(counts), postings.pack((counts == highest).astype(np.uint8))


def _contributions(part: dict):
    pairs = postings.unpack_ascending(part["pairs"])
    values = postings.unpack(part["best"], np.uint8), postings.unpack(part["pair_counts"], np.int64)
    return lambda keys: [v[np.searchsorted(pairs, keys)] for v in values]


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the tokens of two tokenizers line up in each document.

    ``path_a`` names a byte-level tokenizer file (A), ``path_b`` a sentence-piece
    model with byte fallback (B).  Both encode a space and the text; strings of
    special tokens are plain text.  Groups end where tokens of both end, and a
    group's last tokens are linked.

    Returns one row per row of ``docs``: ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent
    of its B id in all documents, ties included), ``count_sum`` (the pairs'
    counts in all documents, added up over the links) and ``groups_sha256`` (of
    the groups' ids as ``a1,a2|b1;a3|b2``).  Null and empty texts, and texts that
    a tokenizer does not give back byte by byte, have no tokens: zeros and ''.
    Repeated rows each count and each give a row; ids may repeat or be null.  An
    empty table gives no rows.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(encoded(docs, path_a, path_b, parts), "aligned")
    runs = stored.where("part IS NOT NULL")
    counts = materialize(postings.counted_by_part(runs, count_pairs, "pairs binary, pair_counts binary, best binary"), "pair-counts")
    sums = postings.add_up(runs, counts, _contributions, ["n_best", "count_sum"])
    number = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (stored.where("part IS NULL").join(sums, ["batch", "place"], "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), number("n_best"),
                    number("count_sum"), "groups_sha256"))


def align_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a sentence-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                 os.path.join(folder, "piece_bpe_32k.model"))
