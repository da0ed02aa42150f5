"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes a set of shingles, a digest of that set and a similarity
   sketch cut into bands (``sketches``).  Documents with the same set form a
   class and go on as one representative.
2. Representatives that share a band are linked to the smallest one in it, and
   the connected components of these links are the candidate groups.  A band
   of m representatives gives m - 1 links, not m * m pairs.
3. Each candidate group is compared exactly, on full shingle sets, in blocks of
   bounded size, and the pairs that reach the threshold are thinned to a
   spanning forest.  Components of these links are the result.

The number of bands follows from the threshold: a pair exactly at it misses
every band with a probability of ``MISS`` at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframe.llm import sketches, words
from bizframe.llm.batches import runs_of
from bizframe.operators.components import connected_components
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

MISS = 1e-5
BAND_ROWS = 4
# Expected size of one side of a comparison block.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 20


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def signatures(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Per row of ``docs`` (id, text): the number of distinct shingles, a 128-bit
    digest of the set, and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column("text")):
                hashes, bounds = texts.lower_ascii().word_hashes()
                shingles, bounds = words.distinct_per_text(*words.shingle_hashes(hashes, bounds, size))
                sketch = sketches.fill_bins(shingles, bounds, bands * BAND_ROWS)
                values = _signed(sketches.band_hashes(sketch, BAND_ROWS).ravel())
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(texts.rows.start, len(bounds) - 1),
                    pa.array(np.diff(bounds)),
                    _signed(words.sums_per_text(words.mix(shingles), bounds)),
                    _signed(words.sums_per_text(words.mix(~shingles), bounds)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, bands, dtype=np.int32)), values),
                ], ["id", "n_shingles", "low", "high", "bands"])

    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string(
        "n_shingles long, low long, high long, bands array<long>").fields])
    return docs.mapInArrow(sign, schema)


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Components of the representatives that share a band: id, component."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = materialize(bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"), "bands")
    return connected_components(bands.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))


def _blocks(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Split every group into parts by hash and give each pair of parts a block:
    id, low, component, part, x, y (the block holds the parts x and y)."""
    members = groups.join(classes.select("id", "n_shingles", "low"), "id")
    parts = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    return (members.join(parts, "component")
            .select("id", "low", "component", part, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
            .select("id", "low", "component", "part", F.least("part", "other").alias("x"),
                    F.greatest("part", "other").alias("y")))


def _forest(sets: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray,
            percent: int) -> tuple[list[int], list[int]]:
    """Links between sets of ``left`` and ``right`` (masks) that reach the threshold, thinned to a forest.

    One set's elements are marked in the vocabulary and counted in all others at once.
    """
    _, elements = np.unique(sets, return_inverse=True)
    marked = np.zeros(len(elements) and int(elements.max()) + 1, np.int64)
    sizes = np.diff(bounds)
    group = np.arange(len(sizes))
    a, b = [], []
    for i in np.flatnonzero(left):
        open_ = right & (group != group[i])
        if not open_.any():
            continue
        own = elements[bounds[i]:bounds[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[elements], bounds[:-1])
        marked[own] = 0
        for j in np.flatnonzero(open_ & (100 * common >= percent * (sizes + sizes[i] - common))):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                a.append(int(i))
                b.append(int(j))
    return a, b


def _exact_links(blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the texts of each block exactly; rows of a block arrive together."""
    key = ["component", "x", "y"]

    def links(table: pa.Table) -> pa.RecordBatch:
        sets, counts, rows = [], [], []
        digests = table.column("low").to_numpy()
        for chunk_start, chunk in _chunks(table.column("text")):
            for texts in words.slices(chunk):
                hashes, bounds = texts.lower_ascii().word_hashes()
                shingles, bounds = words.distinct_per_text(*words.shingle_hashes(hashes, bounds, size))
                digest = words.sums_per_text(words.mix(shingles), bounds).view(np.int64)
                first = chunk_start + texts.rows.start
                for k in np.flatnonzero(digest == digests[first:first + len(digest)]):
                    sets.append(shingles[bounds[k]:bounds[k + 1]])
                    counts.append(len(sets[-1]))
                    rows.append(first + int(k))
        ids, part = table.column("id"), table.column("part").to_numpy()[rows]
        same = table.column("x")[0] == table.column("y")[0]
        x = table.column("x")[0].as_py()
        a, b = _forest(np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.concatenate(([0], np.cumsum(counts, dtype=np.int64))),
                       part == x, (part == x) if same else (part != x), percent)
        take = lambda picked: ids.take(pa.array([rows[i] for i in picked], pa.int64())).combine_chunks()
        return pa.RecordBatch.from_arrays([take(a), take(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, key):
            yield links(table)

    id_type = blocks.schema["id"].dataType
    return (blocks.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(run, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])))


def _chunks(column: pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    start = 0
    for chunk in column.chunks:
        yield start, chunk
        start += len(chunk)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are separated by ASCII white space and compared without the case of
    A-Z.  A text with fewer words than a shingle counts as one shingle; a text
    without words (or null) has no shingle and is linked with nothing.

    Returns one row per id: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    it is that id).  An id that repeats with different texts stands for the one
    with the smallest digest; rows with a null id give no row.
    """
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = materialize(
        signatures(docs, shingle_words, bands).groupBy("id")
        .agg(F.min(F.struct("low", "high", "n_shingles", "bands")).alias("s")).select("id", "s.*"), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("low", "high", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")
    blocks = _blocks(_candidate_groups(classes), classes)
    links = _exact_links(blocks.join(docs, "id"), shingle_words, percent)
    groups = connected_components(links).withColumnRenamed("id", "class_id")
    members = signed.drop("bands").join(
        classes.select("low", "high", "n_shingles", F.col("id").alias("class_id"))
        .join(groups, "class_id", "left"), ["low", "high", "n_shingles"], "left")
    component = F.coalesce("component", "class_id", "id")
    return members.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                          (component == F.col("id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
