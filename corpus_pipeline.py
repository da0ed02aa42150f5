"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.  ``data_dir`` holds the raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm import cotraining, mixing, near_duplicates, packing, privacy
from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier finds of bad quality or toxic."""
    model = cotraining.train(docs, cotraining.fit_for_training(read_table(spark, data_dir, "labels")))
    return cotraining.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat an id are one document, of which one row stays; rows with
    a null id stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    dropped = materialize(groups.where("NOT kept").select("doc_id"), "dropped-ids")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                           "repeated-ids")
    if repeated.isEmpty():
        return kept
    rest = F.struct(*(c for c in docs.columns if c != "doc_id"))
    once = kept.join(repeated, "doc_id").groupBy("doc_id").agg(F.min(rest).alias("row")).select("doc_id", "row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalise personal data and remove words that disclose it."""
    return privacy.remove_private(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their targets."""
    return mixing.resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
