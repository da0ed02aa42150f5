"""Postings of keys in documents, compressed into sorted runs that travel to the keys and back.

A posting says that a key occurs in a document.  Each batch of documents writes
one run per part of the key space: its distinct keys in order, how often each
counts, and the documents of all its postings.  Everything known about a part's
keys over the whole corpus then meets that part's runs (``add_up``), and what
the keys contribute comes back to the documents, added up batch by batch.

Runs of one part are dealt over several tasks, so a key that holds a large share
of all postings does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.llm.batches import runs_of

# Runs of one part that one task adds up.
RUNS_PER_TASK = 64

RUN_FIELDS = "batch long, part int, keys binary, counts binary, sizes binary, documents binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte by byte of significance, which suits small and ascending numbers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_ascending(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def batch_numbers() -> Iterator[int]:
    """Numbers that no other task of the same stage gives out."""
    task = TaskContext.get().partitionId()
    return iter(range(task << 32, task + 1 << 32))


def write_runs(batch: int, keys: np.ndarray, documents: np.ndarray, part_of: Callable[[np.ndarray], np.ndarray],
               counted: np.ndarray | None = None) -> pa.RecordBatch:
    """The runs of one batch.

    ``documents`` holds the place in the batch (below 65,536) of each posting's
    document.  Postings outside the mask ``counted`` travel, but do not count.
    """
    order = np.argsort(keys, kind="stable")
    keys, documents = keys[order], documents[order].astype(np.uint16)
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    sizes = np.diff(starts, append=len(keys))
    counts = sizes if counted is None else np.add.reduceat(counted[order].astype(np.int64), starts) if len(starts) else sizes
    keys = keys[starts]
    parts = part_of(keys)
    rows = []
    by_part = np.argsort(parts, kind="stable")
    for picked in np.split(by_part, np.flatnonzero(np.diff(parts[by_part])) + 1) if len(keys) else []:
        own = sizes[picked]
        postings = np.repeat(starts[picked] - np.cumsum(own) + own, own) + np.arange(own.sum())
        rows.append((batch, int(parts[picked[0]]), pack_ascending(keys[picked]), pack(counts[picked].astype(np.uint32)),
                     pack(own.astype(np.uint32)), pack(documents[postings])))
    columns = list(zip(*rows)) if rows else [()] * 6
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["batch", "part", "keys", "counts", "sizes", "documents"])


def counted_by_part(runs: DataFrame, count: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], Iterator[tuple]],
                    fields: str) -> DataFrame:
    """Apply ``count`` to the (keys, counts) of all runs of each part; it returns rows of ``fields`` after ``part``."""
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ["part"]):
            pairs = ((unpack_ascending(k.as_py()), unpack(c.as_py(), np.uint32).astype(np.int64))
                     for k, c in zip(table["keys"], table["counts"]))
            for row in count(pairs):
                yield pa.RecordBatch.from_arrays([table["part"].slice(0, 1).combine_chunks(), *(pa.array([v]) for v in row)],
                                                 ["part", *names])

    return (runs.select("part", "keys", "counts").repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, f"part int, {fields}"))


def add_up(runs: DataFrame, known: DataFrame, look_up: Callable[[dict], Callable[[np.ndarray], list[np.ndarray]]],
           sums: list[str], kind: str = "long") -> DataFrame:
    """What the keys contribute to each document: ``batch``, ``place`` and the columns ``sums`` of type ``kind``.

    ``known`` has one row for each part.  ``look_up`` gets it and returns a
    function from keys to one array of values for each of the sums.  Documents
    without postings have no row.
    """
    number = np.int64 if kind == "long" else np.float64
    extra = [c for c in known.columns if c != "part"]
    widest = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    shares = -(-widest // RUNS_PER_TASK)

    def contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = lambda *names: [batch.column(n)[i].as_py() for n in names]
                if not batch.column("batch")[i].is_valid:  # sorts before the runs of its part
                    values = look_up(dict(zip(extra, row(*extra))))
                    continue
                number_of_batch, keys, sizes, documents = row("batch", "keys", "sizes", "documents")
                sizes, documents = unpack(sizes, np.uint32), unpack(documents, np.uint16)
                order = np.argsort(documents, kind="stable")
                places = documents[order]
                starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
                totals = [np.add.reduceat(np.repeat(v, sizes)[order].astype(number), starts) for v in values(unpack_ascending(keys))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number_of_batch]), pa.array([pack(places[starts])]), *(pa.array([t.tobytes()]) for t in totals)],
                    ["batch", "places", *sums])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, ["batch"]):
            totals, found = np.zeros((len(sums), 1 << 16), number), np.zeros(1 << 16, bool)
            for places, *parts in zip(*(table[c].to_pylist() for c in ("places", *sums))):
                places = unpack(places, np.uint16)
                found[places] = True
                for total, part in zip(totals, parts):
                    total[places] += np.frombuffer(part, number)
            places = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), table["batch"][0].as_py())), pa.array(places.astype(np.int32)),
                 *(pa.array(t[places]) for t in totals)], ["batch", "place", *sums])

    share = F.pmod(F.xxhash64("batch"), F.lit(shares)).cast("int").alias("share")
    both = (runs.select("part", share, "batch", "keys", "sizes", "documents")
            .unionByName(known.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))), allowMissingColumns=True))
    found = (both.repartition("part", "share").sortWithinPartitions("part", "share", F.col("batch").asc_nulls_first())
             .mapInArrow(contributions, "batch long, places binary, " + ", ".join(f"{s} binary" for s in sums)))
    return (found.repartition("batch").sortWithinPartitions("batch")
            .mapInArrow(together, "batch long, place int, " + ", ".join(f"{s} {kind}" for s in sums)))
