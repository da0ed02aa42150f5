"""Find licences in texts: named by a phrase, or quoted as a notice.

Phrases ("mit license") are looked up directly.  Notices are found with a
positional index of rare words: each template keeps only its words with the
highest inverse document frequency in the corpus at hand, every such word of a
text votes for the place where the template would begin, and a template is
found where enough votes agree and its key phrase is in the text.

A word is a run of ASCII letters, digits and non-ASCII characters, compared
without the case of A-Z.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label: key phrase that a text must hold, and the opening of the licence's standard notice.
TEMPLATES = {
    "gpl": ("gnu general public license",
            "This program is free software you can redistribute it and or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    "apache": ("apache license",
               "Licensed under the Apache License Version 2 0 the License you may not use this file except in "
               "compliance with the License"),
    "mit": ("permission is hereby granted",
            "Permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    "bsd": ("redistribution and use",
            "Redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    "mpl": ("mozilla public license",
            "This Source Code Form is subject to the terms of the Mozilla Public License v 2 0"),
    "isc": ("is hereby granted",
            "Permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    "cc-by": ("creative commons attribution",
              "This work is licensed under a Creative Commons Attribution 4 0 International License"),
}

RARE_WORDS = 8
AGREEING_WORDS = 6

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _pattern(*phrases: str) -> Column:
    """Any of the phrases as whole words, with anything but words in between."""
    options = "|".join((_BETWEEN + "++").join(p.split()) for p in phrases)
    return F.lit(f"(?i)(?<!{_IN_WORD})(?:{options})(?!{_IN_WORD})")


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_IN_WORD + "++")).cast("long")


def _words(text: Column) -> Column:
    """The text's words in order, lower-cased; the first and last may be empty."""
    return F.split(F.lower(text), _BETWEEN + "+")


def phrase_places(text: Column, phrases: dict[str, str]) -> list[Column]:
    """``n_words``, ``n_base``, ``first_word``, ``last_word`` and the sorted ``base`` labels.

    Places are numbers of words from 0; a phrase must not overlap itself.
    """
    n_words = _count_words(text)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        pattern = _pattern(phrase)
        found = F.regexp_like(text, pattern)
        after = F.element_at(F.split(text, pattern, -1), -1)
        counts.append(F.when(found, F.regexp_count(text, pattern)).otherwise(0).cast("long"))
        firsts.append(F.when(found, _count_words(F.split(text, pattern, 2)[0])))
        lasts.append(F.when(found, n_words - _count_words(after) - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    some = F.regexp_like(text, _pattern(*phrases))
    pick = lambda f, columns: F.when(some, f(*columns) if len(columns) > 1 else columns[0])
    return [n_words.alias("n_words"),
            F.when(some, reduce(lambda a, b: a + b, counts)).otherwise(0).cast("long").alias("n_base"),
            pick(F.least, firsts).alias("first_word"), pick(F.greatest, lasts).alias("last_word"),
            F.when(some, F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))))
            .otherwise(F.array().cast("array<string>")).alias("base")]


def rare_word_index(texts: DataFrame, templates: dict[str, tuple[str, str]]) -> DataFrame:
    """Each template's words with the highest IDF over all of ``texts``: word, label, place."""
    spark = texts.sparkSession
    rows = [(w, label, i) for label, (_, notice) in templates.items() for i, w in enumerate(notice.lower().split())]
    postings = spark.createDataFrame(rows, "word string, label string, place int")
    known = F.array(*(F.lit(w) for w in sorted({r[0] for r in rows})))
    frequency = (texts.select(F.explode(F.array_intersect(_words(F.col("text")), known)).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n")))
    # A word that a template repeats would vote for several places, so its first one stands for it.
    first = postings.groupBy("label", "word").agg(F.min("place").alias("place"))
    order = Window.partitionBy("label").orderBy(F.coalesce("n", F.lit(0)), "place")
    return (first.join(frequency, "word", "left").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= RARE_WORDS).select("word", "label", "place"))


def quoted_notices(texts: DataFrame, templates: dict[str, tuple[str, str]]) -> DataFrame:
    """Labels of the notices that each text (id, text) quotes: id, label, ``agreement`` (0 to 1)."""
    index = materialize(rare_word_index(texts, templates), "licence-index")
    holders = texts.where(F.regexp_like("text", _pattern(*(phrase for phrase, _ in templates.values()))))
    # The index has a few rows per template, whatever the corpus.
    votes = (holders.select("id", F.posexplode(_words(F.col("text"))).alias("at", "word"))
             .join(F.broadcast(index), "word")
             .groupBy("id", "label", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.count_distinct("word").alias("n"))
             .groupBy("id", "label").agg(F.max("n").alias("n")).where(F.col("n") >= AGREEING_WORDS))
    keys = F.explode(F.array_compact(F.array(*(F.when(F.regexp_like("text", _pattern(phrase)), F.lit(label))
                                               for label, (phrase, _) in templates.items()))))
    verified = holders.select("id", keys.alias("label")).distinct()
    return votes.join(verified, ["id", "label"]).select("id", "label", (F.col("n") / RARE_WORDS).alias("agreement"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licences of every row's whole text; null reads as empty.

    Returns one row per row of ``docs``: id, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (where the first and last place
    begin, or null), ``base_labels`` and ``labels`` (with quoted notices; both
    sorted and joined by commas) and ``score``: 1 for a phrase, the share of a
    notice's rare words that agree, or 0.  Rows that repeat an id share their
    notices; rows with a null id are searched for phrases only.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    notices = (quoted_notices(texts.where("id IS NOT NULL"), templates).groupBy("id")
               .agg(F.collect_set("label").alias("quoted"), F.max("agreement").alias("agreement")))
    notices = materialize(notices, "licence-notices")
    based = texts.select("id", *phrase_places(F.col("text"), phrases))
    none = F.array().cast("array<string>")
    return based.join(notices, "id", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("quoted", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("agreement", F.lit(0.0))).alias("score"))


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
