"""Score texts with a hierarchical Pitman-Yor language model learned from part of them.

Every context is a restaurant, every token a customer, and customers of one
table eat the same word.  A token's context is the word before it, told apart by
its last three characters; its restaurant orders from the one of the last
character alone, and that from one restaurant that all contexts share.  Opening a
table sends a customer to the parent, so a word that follows many contexts is
likely after new ones too.

Words are dealt over the cluster, so a part holds all restaurants' tables of its
words.  What a part needs of other words are the restaurants' totals, and their
number is fixed (``RESTAURANTS``).  Each Gibbs round seats every customer of all
parts anew, against the totals of the round before.  The predictive probability of
a word is averaged over the last seatings.  Texts are scored by sending every word's
documents to its part and the sums back (``postings``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bizframe.llm import postings, words
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

BATCH_BYTES = 1 << 23
# Bits of a context: 7 of its last byte, 5 of each of the two before.
CONTEXT_BITS, LAST_SHIFT = 17, 10
CONTEXTS, LASTS = 1 << CONTEXT_BITS, 1 << CONTEXT_BITS - LAST_SHIFT
RESTAURANTS = CONTEXTS + LASTS + 1
STRENGTH = 1.0
# Discounts are multiples of 1 / 1024, so that tables are drawn by whole numbers.
UNIT = 1024
ROUNDS, SAMPLES = 4, 4
# Customers of a dish up to which all seatings are summed exactly, and sums held at once.
FEW, STEP_CELLS = 512, 1 << 18
# Share of unknown words among the words that the shared restaurant has never served.
UNKNOWN = 0.9
FAN_IN = 64
SUMMING_TASKS = 32
END = words.mix(np.array([0xE0D], np.uint64))[0]


def tokens(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Key (word and context) of each token, and the bounds of each text's tokens; an end follows the last word."""
    data = texts.data
    starts, ends = texts.word_ranges()
    hashes, bounds = words.range_hashes(data, starts, ends), texts.bounds(starts)
    byte = lambda back: np.where(ends - back >= starts, data[np.maximum(ends - back, 0)], 0).astype(np.uint64)
    context = (byte(1) & np.uint64(127)) << np.uint64(LAST_SHIFT) | (byte(2) & np.uint64(31)) << np.uint64(5) | byte(3) & np.uint64(31)
    n = np.diff(bounds)
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(n)), n)
    out_bounds = bounds + np.arange(len(bounds))
    keys, before = np.full(out_bounds[-1], END), np.zeros(out_bounds[-1] + 1, np.uint64)
    keys[at], before[at + 1] = hashes, context
    before[out_bounds] = 0
    return keys >> np.uint64(CONTEXT_BITS) << np.uint64(CONTEXT_BITS) | before[:-1], out_bounds


@lru_cache
def _seatings(discount: int) -> np.ndarray:
    """Logarithm of the summed weights of all seatings of n customers (row) at t tables (column), up to ``FEW`` customers.

    A table of m customers weighs (1 - d) (2 - d) ... (m - 1 - d), so the last
    customer either opened a table or joined n - 1 others less d for each table.
    """
    logs = np.full((FEW + 1, FEW + 1), -np.inf)
    logs[1, 1] = 0
    for n in range(1, FEW):
        joined = np.log(n - discount / UNIT * np.arange(1, n + 1))
        logs[n + 1, 1:n + 1] = joined + logs[n, 1:n + 1]
        logs[n + 1, 1:n + 2] = np.logaddexp(logs[n + 1, 1:n + 2], logs[n, :n + 1])
    return logs


def _seat_few(n: int, weights: np.ndarray, discount: int, random: np.random.Generator) -> np.ndarray:
    """Tables of dishes with ``n`` customers each, ``SAMPLES`` times (rows)."""
    tables = np.empty((SAMPLES, len(weights)))
    step = max(STEP_CELLS // n, 1)
    for i in range(0, len(weights), step):
        logs = np.log(weights[i:i + step, None]) * np.arange(1, n + 1) + _seatings(discount)[n, 1:n + 1]
        upto = np.cumsum(np.exp(logs - logs.max(axis=1, keepdims=True)), axis=1)
        for row in tables:
            row[i:i + step] = 1 + (upto[:, :-1] <= random.random((len(upto), 1)) * upto[:, -1:]).sum(axis=1)
    return tables


def _seat_many(n: np.ndarray, weights: np.ndarray, discount: int, random: np.random.Generator) -> np.ndarray:
    """Tables of dishes with more than ``FEW`` customers, ``SAMPLES`` times (rows).

    Tables are the points of a Poisson process whose customers add up to n.  Where
    many tables share them, their number is close to normal.  Elsewhere ``FEW`` of
    the customers, drawn at random, see the large tables, and those that they miss
    are a Poisson number.
    """
    d = discount / UNIT
    # ``rest`` solves weights * (1 - rest) * rest ** (d - 1) = n, where the process has n customers on average.
    low, high = np.full(len(n), -700.0), np.zeros(len(n))
    for _ in range(60):
        middle = (low + high) / 2
        above = np.log(weights) + np.log(-np.expm1(middle)) + (d - 1) * middle > np.log(n)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    rest = np.exp(low)
    spread = d + (1 - d) / rest
    expected = weights / d * (1 - rest ** d)
    mean = expected + (1 - d) / rest / spread / (1 - d + rest / (1 - rest)) / 2
    normal = random.normal(mean, np.sqrt(np.maximum(expected - n / spread, 0)), (SAMPLES, len(n)))
    share = (FEW / n) ** d
    seen = _seat_few(FEW, weights * share, discount, random) + random.poisson(weights / d * (1 - share), (SAMPLES, len(n)))
    return np.clip(np.rint(np.where((1 - d) * n * rest > 4 * d, normal, seen)), 1, n)


def seat(customers: np.ndarray, weights: np.ndarray, discount: int, random: np.random.Generator) -> np.ndarray:
    """Average number of tables that the customers of each dish take.

    All customers of a dish get up and sit down again together: one at a table by
    its size less the discount, or at a new one by ``weights``, the chance that the
    parent serves the dish times the restaurant's pull towards new tables.  The
    number of tables is drawn from its distribution over all their seatings.
    """
    mean = np.ones(len(customers))
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, own in zip(sizes.tolist(), np.split(order, starts[1:])):
        if 1 < n <= FEW:
            mean[own] = _seat_few(n, weights[own], discount, random).mean(axis=0)
    many = np.flatnonzero(customers > FEW)
    if len(many):
        mean[many] = _seat_many(customers[many], weights[many], discount, random).mean(axis=0)
    return mean


@dataclass
class Totals:
    """What is known of all words together: customers and tables of each restaurant, discounts by level."""

    customers: np.ndarray
    tables: np.ndarray
    discounts: tuple[int, ...] = (0, 0, 0)
    n_words: int = 0

    @property
    def unserved(self) -> float:
        """Chance of each known word where the shared restaurant opens a table."""
        return (1 - UNKNOWN) / max(self.n_words, 1)

    def pull(self, restaurant, level: int):
        return STRENGTH + self.discounts[level] / UNIT * self.tables[restaurant]

    def chance(self, customers, tables, restaurant, level: int, parent):
        """Predictive probability of dishes with so many customers at so many tables."""
        own = customers - self.discounts[level] / UNIT * tables
        return (own + self.pull(restaurant, level) * parent) / (STRENGTH + self.customers[restaurant])


class Part:
    """The words of one part: their dishes by context, by last character and overall."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.levels = [keys, *(np.unique(keys >> np.uint64(shift)) for shift in (LAST_SHIFT, CONTEXT_BITS))]
        self.parents = [np.searchsorted(self.levels[1], keys >> np.uint64(LAST_SHIFT)),
                        np.searchsorted(self.levels[2], self.levels[1] >> np.uint64(CONTEXT_BITS - LAST_SHIFT))]
        self.restaurants = [restaurant(self.levels[0], 0), restaurant(self.levels[1], 1), restaurant(self.levels[2], 2)]
        self.tables = [np.ones(len(level)) for level in self.levels]

    def customers(self, level: int) -> np.ndarray:
        """Tokens, or the tables that the level below has opened."""
        if level == 0:
            return self.counts
        return np.bincount(self.parents[level - 1], self.tables[level - 1], len(self.levels[level]))

    def chances(self, totals: Totals) -> list[np.ndarray]:
        """Probability of each word overall, and after each last character."""
        overall = totals.chance(self.customers(2), self.tables[2], self.restaurants[2], 2, totals.unserved)
        return [totals.chance(self.customers(1), self.tables[1], self.restaurants[1], 1, overall[self.parents[1]]), overall]

    def seat_all(self, totals: Totals, random: np.random.Generator) -> None:
        """One Gibbs round, from the contexts up."""
        by_last, overall = self.chances(totals)
        for level, parent in enumerate((by_last[self.parents[0]], overall[self.parents[1]], totals.unserved)):
            weights = np.broadcast_to(totals.pull(self.restaurants[level], level) * parent, len(self.levels[level]))
            self.tables[level] = seat(np.rint(self.customers(level)).astype(np.int64), weights, totals.discounts[level], random)

    def totals(self) -> tuple[list[int], list[float], list[float]]:
        """Restaurants with customers, and their customers and tables in this part."""
        sums = [sum(np.bincount(r, values, RESTAURANTS) for r, values in zip(self.restaurants, x))
                for x in ([self.customers(i) for i in range(3)], self.tables)]
        used = np.flatnonzero(sums[1])
        return used, sums[0][used], sums[1][used]


def restaurant(dishes: np.ndarray, level: int) -> np.ndarray:
    """Number of the restaurant in which each dish of a level is served."""
    dishes = dishes.astype(np.int64)
    return (dishes & CONTEXTS - 1, CONTEXTS + (dishes & LASTS - 1), np.full(len(dishes), RESTAURANTS - 1))[level]


def _merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


_TOTALS = "restaurants array<long>, customers array<double>, tables array<double>"


def count_words(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """All learned dishes of a part, the first totals, and how many dishes of each level have one or two customers."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for keys, counts in runs:
        held.append((keys[counts > 0], counts[counts > 0]))
        if len(held) == FAN_IN:
            held = [_merged(held)]
    part = Part(*_merged(held))
    few = [int((part.customers(level) == n).sum()) for level in range(3) for n in (1, 2)]
    yield postings.pack_ascending(part.keys), postings.pack(part.counts), *part.totals(), few


def _totals(parts: DataFrame, **known) -> Totals:
    """Add up all parts, first within a few tasks; at most ``RESTAURANTS`` rows come to the driver."""
    names = ["restaurants", "customers", "tables"]

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, RESTAURANTS))
        for batch in batches:
            restaurants, *values = (batch.column(c).flatten().to_numpy() for c in names)
            for total, value in zip(sums, values):
                total += np.bincount(restaurants, value, RESTAURANTS)
        used = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used]) for total in sums)], names)

    rows = (parts.select(*names).coalesce(SUMMING_TASKS).mapInArrow(in_task, "restaurants long, customers double, tables double")
            .groupBy("restaurants").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas())
    customers, tables = np.zeros(RESTAURANTS), np.zeros(RESTAURANTS)
    customers[rows["restaurants"]], tables[rows["restaurants"]] = rows["customers"], rows["tables"]
    return Totals(customers, tables, **known)


def _gibbs_round(counted: DataFrame, totals: Totals, seed: int) -> DataFrame:
    """Seat all words anew: the average tables of each part's dishes, and the parts' totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "keys", "counts"))):
                part = Part(postings.unpack_ascending(keys), postings.unpack(counts, np.int64))
                part.seat_all(totals, np.random.default_rng((seed, number)))
                row = (*(postings.pack(t.astype(np.float32)) for t in part.tables), *part.totals())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), *(pa.array([v]) for v in row)],
                    ["part", "tables_0", "tables_1", "tables_2", "restaurants", "customers", "tables"])

    return counted.mapInArrow(run, f"part int, tables_0 binary, tables_1 binary, tables_2 binary, {_TOTALS}")


def _scores(totals: Totals):
    """For a part's row, a function from keys to known tokens and the logarithms of both models."""

    def of_part(row: dict):
        part = Part(postings.unpack_ascending(row["learned"]), postings.unpack(row["learned_counts"], np.int64))
        part.tables = [postings.unpack(row[f"tables_{level}"], np.float32).astype(np.float64) for level in range(3)]
        by_last, overall = part.chances(totals)
        own = part.counts - totals.discounts[0] / UNIT * part.tables[0]
        tokens_of = np.bincount(part.parents[1][part.parents[0]], part.counts, len(overall))
        unseen = totals.pull(RESTAURANTS - 1, 2) / (STRENGTH + totals.customers[-1]) * np.array([UNKNOWN])

        def find(dishes: np.ndarray, wanted: np.ndarray, values: np.ndarray, otherwise) -> np.ndarray:
            at = np.minimum(np.searchsorted(dishes, wanted), len(dishes) - 1)
            return np.where(dishes[at] == wanted, values[at], otherwise) if len(dishes) else np.zeros(len(wanted)) + otherwise

        def look_up(keys: np.ndarray) -> list[np.ndarray]:
            with_last, word = keys >> np.uint64(LAST_SHIFT), keys >> np.uint64(CONTEXT_BITS)
            n = find(part.levels[2], word, tokens_of, 0)
            chance = find(part.levels[2], word, overall, unseen)
            chance = find(part.levels[1], with_last, by_last, totals.chance(0, 0, restaurant(with_last, 1), 1, chance))
            chance = totals.chance(find(part.levels[0], keys, own, 0), 0, restaurant(keys, 0), 0, chance)
            return [(n > 0).astype(np.float64), np.log10(n + 0.5), np.log10(chance)]

        return look_up

    return of_part


def _scan(docs: DataFrame, parts: int) -> DataFrame:
    """One row for each row of ``docs`` (id, text, held_out) and, with a ``part``, the runs of its tokens."""
    fields = T._parse_datatype_string(f"held_out boolean, n_tokens long, place int, {postings.RUN_FIELDS}")
    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType), *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, kinds = postings.batch_numbers(), to_arrow_schema(schema)
        part_of = lambda keys: (words.mix(keys >> np.uint64(CONTEXT_BITS)) % np.uint64(parts)).astype(np.int32)
        for batch in batches:
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for texts in words.slices(batch.column("text"), BATCH_BYTES):
                keys, bounds = tokens(texts.lower_ascii())
                n, number = np.diff(bounds), next(numbers)
                place = np.repeat(np.arange(len(n)), n)
                own = slice(texts.rows.start, texts.rows.start + len(n))
                rows = pa.RecordBatch.from_pydict({
                    "id": batch.column("id")[own], "held_out": pa.array(held_out[own]), "n_tokens": pa.array(n),
                    "batch": pa.array(np.full(len(n), number)), "place": pa.array(np.arange(len(n), dtype=np.int32))})
                for part in (rows, postings.write_runs(number, keys, place, part_of, ~held_out[own][place])):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(f.name) if f.name in part.schema.names else pa.nulls(part.num_rows, f.type) for f in kinds], kinds.names)

    return docs.mapInArrow(run, schema)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Logarithm (base 10) of each text's probability, under a model of the rows that ``held_out`` does not select.

    Tokens are the words between ASCII white space, compared without the case of
    A-Z, and one end.  Perplexity is ``10 ** (-score / n_tokens)``.

    Returns one row per row of ``docs``: ``id_col``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that were learned), ``train_tokens`` (learned in all),
    ``base_score`` (words on their own, each count raised by one half) and
    ``score``.  Null and empty texts are an end alone.  Rows for which
    ``held_out`` is null are learned from.  Repeated rows each count and each give
    a row; ids may repeat or be null.  An empty table gives no rows; without rows
    to learn from, every token is unknown.  Other columns are not read.  Words are
    told apart by 47 bits of a hash and their part.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    stored = materialize(_scan(docs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "token-runs")
    runs = stored.where("part IS NOT NULL")
    counted = materialize(postings.counted_by_part(runs, count_words, f"keys binary, counts binary, {_TOTALS}, few array<long>"), "words")

    few = counted.agg(*(F.coalesce(F.sum(F.col("few")[i]), F.lit(0)) for i in range(6))).first()
    discounts = tuple(round(UNIT * min(max(one / max(one + 2 * two, 1), 0.1), 0.95)) for one, two in zip(few[::2], few[1::2]))
    totals = _totals(counted)
    n, n_words = int(totals.customers[:CONTEXTS].sum()), int(totals.tables[-1])
    totals.discounts, totals.n_words = discounts, n_words
    for seed in range(ROUNDS):
        seated = materialize(_gibbs_round(counted.select("part", "keys", "counts"), totals, seed), "seated-words")
        totals = _totals(seated, discounts=discounts, n_words=n_words)

    known = (counted.select("part", F.col("keys").alias("learned"), F.col("counts").alias("learned_counts"))
             .join(seated.select("part", *(f"tables_{level}" for level in range(3))), "part"))
    sums = postings.add_up(runs, known, _scores(totals), ["n_known", "base", "score"], "double")
    share = float(np.log10(n + 0.5 * (n_words + 1)))
    return (stored.where("part IS NULL").join(sums, ["batch", "place"])
            .select(F.col("id").alias(id_col), "held_out", "n_tokens", F.col("n_known").cast("long").alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * share).alias("base_score"), "score"))


def score_documents_by_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about a fifth of them, by a checksum of the id, are not learned from."""
    return score_texts(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
