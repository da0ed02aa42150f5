"""Score documents by two classifiers that teach each other.

One classifier sees the words of a text, the other the page around them: where
it comes from and how it is laid out.  Both start from the labelled documents.
In each round, every document without a label that one view is sure about
becomes a training case for the other view.  At the end a small regression on
labelled documents kept aside weighs the two scores into one probability.

A view is a table of log-odds per feature, so training is counting: each task
adds up its documents, and only the sums, whose number is fixed, are collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframe.llm import rules, words
from bizframe.sources.io import read_table

ROUNDS = 2
# A view is sure where it is right this often on the labelled documents kept aside, and on enough of them: this many
# over the share of the other class, as a row of right verdicts on the common class says little.
CONFIDENT, LEAST_CASES = 0.98, 30
# Labelled documents used for fitting at most; one in KEPT_ASIDE of them only calibrates.
FIT_LABELS = 50_000
KEPT_ASIDE = 4
WORD_CELLS = 1 << 18
STEM_BYTES = 5
# A feature counts only if its log-odds are this large and this many standard errors from chance.
LEAST_LOG_ODDS, LEAST_ERRORS = 2.0, 5.0

_STEPS = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9, 1.5, 3, 5, 8, 12, 20])
_NUMBERS, _NAMES = 32, 1024  # cells of one number and of one name
PAGE_COLUMNS = ("source", "lang")


@dataclass
class Model:
    """Log-odds of the cells of both views, and the weights of (1, word score, page score)
    for each view alone and for both together."""

    word_odds: np.ndarray
    page_odds: np.ndarray
    by_words: np.ndarray
    by_page: np.ndarray
    by_both: np.ndarray
    words_sure: tuple[float, float] = (-1.0, 2.0)  # bad up to the first probability, good from the second
    page_sure: tuple[float, float] = (-1.0, 2.0)


def _word_cells(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells of each text's words and word stems, and the text of each."""
    lower = texts.lower_ascii()
    starts, ends = lower.word_ranges(words.LETTERS)
    text = np.searchsorted(lower.offsets, starts, "right") - 1
    long = ends - starts > STEM_BYTES
    stems = words.range_hashes(lower.data, starts[long], starts[long] + STEM_BYTES) + np.uint64(1)
    hashes = np.concatenate((words.range_hashes(lower.data, starts, ends), stems))
    keys = np.concatenate((text, text[long])) * WORD_CELLS + (hashes % np.uint64(WORD_CELLS)).astype(np.int64)
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys % WORD_CELLS, keys // WORD_CELLS


def _page_cells(texts: words.Texts, names: list[pa.Array]) -> np.ndarray:
    """One cell per text for every name and layout measure, as rows."""
    n_words, chars, symbols, lines, repeated_lines, repeated, letters, capitals, letter_words = rules.measured(texts)
    per = lambda a, b: np.searchsorted(_STEPS, a / np.maximum(b, 1))
    numbers = [np.minimum(np.log2(n_words + 1).astype(np.int64), 31), np.minimum(np.log2(n_words / np.maximum(lines, 1) + 1).astype(np.int64), 31),
               per(chars, n_words), per(symbols, n_words), per(repeated_lines, lines), per(repeated, n_words),
               per(capitals, letters), per(letter_words, n_words)]
    cells = [k * _NUMBERS + x for k, x in enumerate(numbers)]
    for k, column in enumerate(names):
        coded = column.slice(texts.rows.start, texts.rows.stop - texts.rows.start).cast(pa.string()).fill_null("\x00").dictionary_encode()
        codes = np.array([zlib.crc32(v.encode()) % _NAMES for v in coded.dictionary.to_pylist()], np.int64)
        cells.append(len(numbers) * _NUMBERS + k * _NAMES + codes[coded.indices.to_numpy()])
    return np.stack(cells, axis=1)


def _page_size(page_cols: Sequence[str]) -> int:
    return 8 * _NUMBERS + len(page_cols) * _NAMES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _regression(scores: np.ndarray, good: np.ndarray, used: tuple[int, ...]) -> np.ndarray:
    """Weights of (1, word score, page score) by Newton's method with a small ridge; unused scores weigh 0."""
    x, weights = np.column_stack((np.ones(len(scores)), scores))[:, used], np.zeros(len(used))
    for _ in range(25):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (good - p) - 1e-2 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(used)), gradient)
    out = np.zeros(3)
    out[list(used)] = weights
    return out


def _sure(probability: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The probabilities up to and from which a view's verdicts are reliable."""

    def reach(p: np.ndarray, right: np.ndarray, none: float) -> float:
        order = np.argsort(p, kind="stable")
        p, n = p[order], np.arange(1, len(p) + 1)
        enough = (np.cumsum(right[order]) >= CONFIDENT * n) & (n * (1 - right.mean()) >= LEAST_CASES) & np.append(p[1:] > p[:-1], True)[:len(p)]
        return float(p[np.flatnonzero(enough)[-1]]) if enough.any() else none

    if not len(good):
        return -1.0, 2.0
    return reach(probability, 1 - good, -1.0), -reach(-probability, good, -2.0)


def _odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log-odds for good documents of each cell from its counts in (bad, good) documents."""
    if not totals.all():
        return np.zeros(counts.shape[1])
    seen, share = counts.sum(axis=0), totals[1] / totals.sum()
    odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
    errors = np.abs(counts[1] - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    return np.where((np.abs(odds) >= LEAST_LOG_ODDS) & (errors >= LEAST_ERRORS), odds, 0.0)


class _Views:
    """What both views see in one slice of documents, with the model's scores."""

    def __init__(self, texts: words.Texts, names: list[pa.Array], model: Model | None):
        self.n = len(texts.offsets) - 1
        self.cells, self.text = _word_cells(texts)
        self.page = _page_cells(texts, names)
        if model:
            self.scores = np.column_stack((np.bincount(self.text, model.word_odds[self.cells], self.n),
                                           model.page_odds[self.page].sum(axis=1)))

    def probability(self, weights: np.ndarray) -> np.ndarray:
        return _sigmoid(weights[0] + self.scores @ weights[1:])


def _count(docs: DataFrame, model: Model | None, text_col: str, page_cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Train both views on the labelled rows and on what the other view of ``model`` is sure about.

    ``docs`` has ``_good``: true, false or null.
    """
    page_size = _page_size(page_cols)
    sizes = [2 * WORD_CELLS, 2 * page_size, 2, 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(n) for n in sizes]
        for batch in batches:
            label = batch.column("_good").cast(pa.int64()).fill_null(-1).to_numpy()
            for texts in words.slices(batch.column(text_col), 1 << 22):
                views = _Views(texts, [batch.column(c) for c in page_cols], model)
                for_words = for_page = label[texts.rows]
                if model:
                    verdict = lambda p, sure: np.where(p <= sure[0], 0, np.where(p >= sure[1], 1, -1))
                    for_words = np.where(label[texts.rows] < 0, verdict(views.probability(model.by_page), model.page_sure), for_words)
                    for_page = np.where(label[texts.rows] < 0, verdict(views.probability(model.by_words), model.words_sure), for_page)
                own = for_words[views.text]
                sums[0] += np.bincount((own * WORD_CELLS + views.cells)[own >= 0], minlength=sizes[0])
                own = for_page[:, None]
                sums[1] += np.bincount((own * page_size + views.page)[for_page >= 0].ravel(), minlength=sizes[1])
                sums[2] += np.bincount(for_words[for_words >= 0], minlength=2)
                sums[3] += np.bincount(for_page[for_page >= 0], minlength=2)
        flat = np.concatenate(sums)
        cell = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(flat[cell])], ["cell", "n"])

    counted = (docs.select(text_col, *page_cols, "_good").mapInArrow(run, "cell long, n double")
               .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    flat = np.zeros(sum(sizes))
    flat[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    by_words, by_page, n_words, n_page = np.split(flat, np.cumsum(sizes)[:-1])
    return _odds(by_words.reshape(2, -1), n_words), _odds(by_page.reshape(2, -1), n_page)


def _calibrate(aside: DataFrame, odds: tuple[np.ndarray, np.ndarray], text_col: str, page_cols: Sequence[str]) -> Model:
    """Fit the weights of the scores on labelled documents that took no part in counting."""
    model = Model(*odds, *np.zeros((3, 3)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column(text_col), 1 << 22):
                scores = _Views(texts, [batch.column(c) for c in page_cols], model).scores
                yield pa.RecordBatch.from_arrays(
                    [pa.array(scores[:, 0]), pa.array(scores[:, 1]),
                     batch.column("_good").slice(texts.rows.start, len(scores)).cast(pa.float64())], ["words", "page", "good"])

    # At most FIT_LABELS / KEPT_ASIDE rows of three numbers.
    rows = aside.select(text_col, *page_cols, "_good").mapInArrow(run, "words double, page double, good double").toArrow()
    scores = np.column_stack((rows["words"].to_numpy(), rows["page"].to_numpy()))
    good = rows["good"].to_numpy()
    by_words, by_page, by_both = (_regression(scores, good, used) for used in ((0, 1), (0, 2), (0, 1, 2)))
    sure = lambda weights: _sure(_sigmoid(weights[0] + scores @ weights[1:]), good)
    return Model(*odds, by_words, by_page, by_both, sure(by_words), sure(by_page))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          page_cols: Sequence[str] = PAGE_COLUMNS, rounds: int = ROUNDS) -> Model:
    """Learn from ``labels`` (id, ``good``) and from all other documents.

    Of more than ``FIT_LABELS`` labels, those with the smallest hashes are used.
    A null label is none; an id labelled both ways counts as bad.  Without
    labels of both kinds, every document gets the share of good labels (or one
    half) as its score.
    """
    used = (labels.where(F.col(id_col).isNotNull() & F.col("good").isNotNull())
            .groupBy(F.col(id_col).alias("_id")).agg(F.min("good").alias("_good"))
            .orderBy(F.xxhash64("_id"), "_id").limit(FIT_LABELS))
    rows = docs.select(F.col(id_col).alias("_id"), text_col, *page_cols)
    aside = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(KEPT_ASIDE)) == 0
    # The labels in use are limited to FIT_LABELS rows of an id and a flag.
    labelled = rows.join(F.broadcast(used), "_id")
    first = _count(labelled.where(~aside), None, text_col, page_cols)
    model = _calibrate(labelled.where(aside), first, text_col, page_cols)
    everything = (rows.join(F.broadcast(used), "_id", "left")
                  .where(F.col("_good").isNull() | ~aside))
    for _ in range(rounds):
        taught = _count(everything, model, text_col, page_cols)
        # What the labels settle stands: the cases that a view passes on are those it can see, not a fair sample.
        odds = tuple(np.where(own != 0, own, new) for own, new in zip(first, taught))
        model = _calibrate(labelled.where(aside), odds, text_col, page_cols)
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
          page_cols: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Probability that each row of ``docs`` is good, by words, by page and by both.

    Null text reads as empty; repeated rows and null ids are scored like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column(1), 1 << 22):
                views = _Views(texts, batch.columns[2:], model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.rows.start, views.n),
                     *(pa.array(views.probability(w)) for w in (model.by_words, model.by_page, model.by_both))], schema.names)

    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, T.DoubleType()) for n in ("word_score", "page_score", "score"))])
    return docs.select(id_col, text_col, *page_cols).mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text",
              page_cols: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, unchanged."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index(text_col)
        for batch in batches:
            for texts in words.slices(batch.column(at), 1 << 22):
                views = _Views(texts, [batch.column(names.index(c)) for c in page_cols], model)
                yield (batch.slice(texts.rows.start, views.n)
                       .filter(pa.array(views.probability(model.by_both) >= least)))

    return docs.mapInArrow(run, docs.schema)


def fit_for_training(labels: DataFrame) -> DataFrame:
    """Labels of documents to keep: of good quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones, and which to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, fit_for_training(read_table(spark, data_dir, "labels")))
    return score(docs, model).withColumn("kept", F.col("score") >= 0.5)
