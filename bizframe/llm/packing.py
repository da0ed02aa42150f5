"""Pack tokenised documents into sequences of a fixed length with little padding.

A document longer than a window is first cut into full windows, which are
sequences of their own.  What remains is placed best fit first, longest piece
first: a segment tree over the remaining capacities finds the open sequence
that the piece leaves fullest.  Pieces are packed in groups of bounded size, so
every group wastes at most its last few sequences.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from bizframe.llm import words
from bizframe.llm.batches import runs_of
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

WINDOW = 4096
END_ID = 2
GROUP_PIECES = 50_000
# Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000

_PLAIN = re.compile("([A-Za-z]+)([.,]?)")
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-į]+")
# Holds every case that words are told apart by.
_PROBE = "The naïve Élan, it's 12.5% (of) END. \n x_1 日本"


class WordIds:
    """Token ids of words between ASCII white space, remembered by the words' hashes.

    The vocabulary drops white space and never merges across it, so a text's
    ids are its words' ids end to end.  A word of letters alone goes straight
    to the vocabulary's merges; any other word goes through the whole tokenizer.
    A tokenizer that works otherwise is refused.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.marks = {m: self._merge(m) for m in ".,"} | {"": []}
        if [i for w in _PROBE.split() for i in self.encode(w)] != self.tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path}: the ids of a text are not those of its lower-cased words, which packing relies on")
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _merge(self, run: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(run)]

    def encode(self, word: str) -> list[int]:
        if plain := _PLAIN.fullmatch(word):
            return self._merge(plain[1].lower()) + self.marks[plain[2]]
        if _LATIN.fullmatch(word) and unicodedata.is_normalized("NFC", word) and "İ" not in word:
            return self._merge(self.bytes.pre_tokenize_str(word.lower())[0][0])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        """Add words that are not known yet; ``hashes`` ascend."""
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.forget()
        ids = [self.encode(t.decode()) for t in texts]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.lengths = np.insert(self.starts, at, starts), np.insert(self.lengths, at, lengths)

    def of(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's bounds among them."""
        starts, ends = texts.word_ranges()
        hashes = words.range_hashes(texts.data, starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        if not known.all():
            if len(self.hashes) + (~known).sum() > REMEMBERED:
                self.forget()
                known[:] = False
            raw = texts.data.tobytes()
            self.learn(distinct[~known], [raw[starts[i]:ends[i]] for i in first[~known]])
            at = np.searchsorted(self.hashes, distinct)
        lengths = self.lengths[at][which]
        ends_at = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[at][which] - ends_at + lengths, lengths) + np.arange(lengths.sum())]
        return ids, np.concatenate(([0], ends_at))[texts.bounds(starts)]


_word_ids: dict[str, WordIds] = {}


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Tokenise every row and cut it into full windows and a rest.

    A row's ids are those of its whole text (null reads as empty) followed by
    ``END_ID``.  Returns per piece: id, ``start``, ``length``, ``ids_crc32`` (of
    little-endian 32-bit ids), ``doc_tokens`` and, if asked for, ``ids``.
    """
    columns = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _word_ids:
            _word_ids[tokenizer] = WordIds(tokenizer)
        for batch in batches:
            for texts in words.slices(batch.column(1), 1 << 22):
                ids, bounds = _word_ids[tokenizer].of(texts)
                rows, starts, tokens, crcs, parts = [], [], [], [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(own), window):
                        part = own[start:start + window]
                        rows.append(texts.rows.start + row)
                        starts.append(start)
                        tokens.append(len(own))
                        crcs.append(zlib.crc32(part.tobytes()))
                        if with_ids:
                            parts.append(part.astype(np.int32))
                start, tokens = np.array(starts, np.int64), np.array(tokens, np.int64)
                out = [batch.column(0).take(pa.array(rows)), pa.array(start),
                       pa.array(np.minimum(tokens - start, window)), pa.array(crcs, pa.int64()), pa.array(tokens)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts))))
                yield pa.RecordBatch.from_arrays(out, schema.names)

    schema = T.StructType([docs.schema[id_col], *T._parse_datatype_string(columns).fields])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first, each where it leaves the least room.

    Returns each piece's sequence and offset.  Leaf c of the tree counts the
    open sequences with room for c more tokens; the search takes the smallest
    such c that is at least the piece's length.
    """
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)
    open_by_room: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0

    def add(room: int, change: int) -> None:
        node = room + leaves
        while node:
            tree[node] += change
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = length + leaves
        while node and not tree[node]:  # go on to the next subtree on the right
            while node & 1:
                node >>= 1
            node = node and node + 1
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            sequence[i] = open_by_room[room].pop()
            add(room, -1)
        else:
            sequence[i], room = n, window
            n += 1
        offset[i] = window - room
        if room > length:
            open_by_room[room - length].append(int(sequence[i]))
            add(room - length, 1)
    return sequence, offset


def pack(cut: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``cut`` is a stored table of pieces with a unique ``piece`` number.  Other
    columns pass through.
    """
    groups = max(1, -(-cut.where(F.col("length") < window).count() // GROUP_PIECES))
    full = cut.where(F.col("length") == window).select("*", (-1 - F.col("piece")).alias("sequence_id"),
                                                       F.lit(0).cast("long").alias("offset"))
    rest = cut.where(F.col("length") < window).withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ("group",)):
            sequence, offset = best_fit(table["length"].to_numpy(), window)
            group = table["group"][0].as_py()
            yield from (table.drop_columns("group").append_column("sequence_id", pa.array(sequence + (group << 32)))
                        .append_column("offset", pa.array(offset)).to_batches())

    packed = (rest.repartition("group").sortWithinPartitions("group", "piece")
              .mapInArrow(place, full.schema))
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise, cut and pack all rows of ``docs``; repeated rows are packed again.

    Returns one row per piece: id, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and, if asked for, ``ids``.
    Sequence ids are unique but not dense.  An empty table gives no rows.
    """
    numbered = pieces(docs, tokenizer, window, with_ids, id_col, text_col).withColumn(
        "piece", F.monotonically_increasing_id())
    cut = materialize(numbered, "pieces")
    packed = pack(cut.drop("ids"), window)
    if with_ids:
        packed = packed.join(cut.select("piece", "ids"), "piece")
    return packed.drop("piece")


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens of the lower-case word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
