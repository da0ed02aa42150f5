"""Quality rules kept as a ledger of measurements and failure bits.

Every text is measured once, every rule is evaluated once, and a failed rule
sets its bit in ``failed``.  A policy is a named set of rules: applying one,
comparing versions or asking what a single rule costs are then bit operations
over the stored ledger, without reading a text again.

Rules are only ever appended, so a stored ledger stays readable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizframe.llm import words
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

# Failure conditions over the measurements; a rule's place is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > n_letters",
    "no_letters": "10 * n_letter_words < 7 * n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals", "n_letter_words")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTERS = _CAPITALS | (np.arange(256) >= 97) & (np.arange(256) <= 122)
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80


def _covered_words(hashes: np.ndarray, bounds: np.ndarray, size: int = 3) -> np.ndarray:
    """Mark the words inside a window of ``size`` words that its text holds twice or more."""
    covered = np.zeros(len(hashes), bool)
    windows, window_bounds = words.shingle_hashes(hashes, bounds, size)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(window_bounds))
    keys = words.mix(windows + text.astype(np.uint64))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        at = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        found = np.flatnonzero(repeated[at] == keys)
        first = found - window_bounds[text[found]] + bounds[text[found]]
        for k in range(size):
            covered[first + k] = True
    return covered


def _repeated_lines(texts: words.Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(breaks, len(texts.data))[np.searchsorted(breaks, starts)],
                      texts.offsets[np.searchsorted(texts.offsets, starts, "right")])
    worded = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[worded], ends[worded]
    bounds = texts.bounds(starts)
    lines = np.diff(bounds)
    _, distinct = words.distinct_per_text(words.range_hashes(texts.data, starts, ends), bounds)
    return lines, lines - np.diff(distinct)


def measured(texts: words.Texts) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for a slice of texts."""
    starts, ends = texts.word_ranges()
    bounds = texts.bounds(starts)
    hashes = words.range_hashes(texts.data, starts, ends)
    per_text = lambda table: words.sums_per_text(table[texts.data].astype(np.int64), texts.offsets)
    lines, repeated_lines = _repeated_lines(texts, starts)
    letters = np.concatenate(([0], np.cumsum((_LETTERS | (np.arange(256) > 127))[texts.data])))
    return [np.diff(bounds), per_text(words.SPACED & _CHARACTER_STARTS), per_text(_SYMBOLS), lines, repeated_lines,
            words.sums_per_text(_covered_words(hashes, bounds).astype(np.int64), bounds),
            per_text(_LETTERS), per_text(_CAPITALS),
            words.sums_per_text((letters[ends] > letters[starts]).astype(np.int64), bounds)]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over the whole text of every row; null reads as empty text.

    ``word_chars`` counts characters in words, ``n_lines`` lines that hold a
    word, ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words``
    words in three-word windows that the text holds twice or more.  Letters and
    capitals are ASCII; a letter word also may hold any non-ASCII character.
    Rows keep their number: repeated or null ids are measured like all others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.slices(batch.column(1), 1 << 22):
                ids = batch.column(0).slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, measured(texts))], [id_col, *MEASURES])

    schema = T.StructType([docs.schema[id_col], *(T.StructField(m, T.LongType()) for m in MEASURES)])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def ledger(measures: DataFrame) -> DataFrame:
    """Add ``failed``: bit k is set where rule k fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measures.withColumn("failed", failed)


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(stored: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rows that fail it, and rows that only it rejects."""
    within = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    counts = stored.groupBy(within.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask(policy) & 1 << k).alias("bit"))
                      for k, r in enumerate(RULES) if r in POLICIES[policy]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("failed", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this")))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements and verdicts of all documents under the current policy."""
    stored = materialize(ledger(measure(read_table(spark, data_dir, "documents"))), "rule-ledger")
    return stored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")
