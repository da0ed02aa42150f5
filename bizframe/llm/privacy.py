"""Find and remove personal data, and words that give it away.

Patterns find protected values (addresses, card and phone numbers).  Other
words can reveal them too: a user name that stands beside one e-mail address
and nowhere else tells as much as the address.  The corpus shows how much: the
pointwise mutual information of a word and a value, against the information of
the value itself,

    PMI(word, value) = log2(n(word, value) * N / (n(word) * n(value)))
    IC(value)        = log2(N / n(value))

where n counts texts, and a word counts beside a value if it stands within
``REACH`` characters of it.  A word with PMI >= ``DISCLOSURE`` * IC discloses the
value and is treated like it, wherever it stands.

Copies of one text are no evidence, however many there are: the texts around a
pair must differ.  Each text has a few smallest hashes over its three-word
sequences.  Near copies agree in most of them and different messages hardly
ever do, even if they end in the same signature.  A pair counts if, by one of
these hashes, at least ``LEAST_TEXTS`` texts differ and none makes up most of
its sightings.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize
from bizframe.sources.io import read_table

DISCLOSURE = 0.9
LEAST_TEXTS = 3
# Hash functions that tell different texts from copies.
WORDINGS = 4
# Characters on either side of a value whose words are set against it.
REACH = 120

# A search may begin where the last match ended or at the start of a run, since a later start in the same run can't
# match if the first doesn't; possessive repeats keep long runs linear.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without this hold no match that counts.
_NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one: number ranges, lengths, check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(value, F.lit(_OCTETS))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _cut(kind_no: int, pattern: Column, text: Column, needed: Column) -> Column:
    """The text between matches and the match that follows each part (null after the last)."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda part, value: F.struct(
                           F.lit(kind_no).alias("kind"), F.char_length(part).cast("long").alias("gap"), value.alias("value"),
                           F.left(part, F.lit(REACH)).alias("head"), F.right(part, F.lit(REACH)).alias("tail")))
    return F.when(needed, parts)


def _spans(texts: DataFrame, cuts: list[Column]) -> DataFrame:
    """Every match with its place: row, id, digest, kind, value, start, end, before, after.

    A text without matches keeps one row without a value.  The place is a
    running sum over a text's matches, so a text may have any number of them.
    """
    none = F.array().cast("array<struct<kind:int,gap:bigint,value:string,head:string,tail:string>>")
    parts = texts.select("row", "id", "digest", F.posexplode_outer(F.concat(*(F.coalesce(c, none) for c in cuts))).alias("pos", "part"))
    parts = parts.select("row", "id", "digest", "pos", "part.*").repartition("row")
    order = Window.partitionBy("row", "kind").orderBy("pos")
    length = F.coalesce(F.char_length("value"), F.lit(0))
    end = F.sum(F.col("gap") + length).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return parts.select("row", "id", "digest", "kind", "value", (end - length).alias("start"), end.alias("end"),
                        F.col("tail").alias("before"), F.lead("head").over(order).alias("after"))


def protected_values(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All valid matches of the patterns, and one row without a value for each text (see ``_spans``)."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.xxhash64(text_col).alias("digest"), F.coalesce(text_col, F.lit("")).alias("text"))
    text = F.col("text")
    cuts = [_cut(k, F.lit(pattern), text, F.regexp_like(text, F.lit(_NEEDED[kind])))
            for k, (kind, pattern) in enumerate(KINDS.items())]
    valid = reduce(lambda c, k: c.when(F.col("kind") == k[0], _valid(k[1], F.col("value"))), enumerate(KINDS), F)
    found = _spans(texts, cuts)
    # A text's last part of each kind has no value and stands for the text itself.
    return found.where(F.col("value").isNull() | valid)


def _wording(text: Column) -> Column:
    """The smallest hash of the text's three-word sequences under each of ``WORDINGS`` functions."""
    words = F.split(F.lower(text), _BETWEEN)
    later = lambda n: F.slice(words, n + 1, F.greatest(F.size(words) - n, F.lit(0)))
    pairs = F.zip_with(words, later(1), lambda a, b: F.xxhash64(a, b))
    largest = F.array(*(F.lit((1 << 63) - 1) for _ in range(WORDINGS)))
    return F.aggregate(F.zip_with(pairs, later(2), lambda a, b: F.xxhash64(a, b)), largest, lambda low, h: F.array(
        *(F.least(F.get(low, F.lit(k)), F.xxhash64(h, F.lit(k))) for k in range(WORDINGS))))


def disclosing_terms(docs: DataFrame, values: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of ``docs`` that disclose one of the protected ``values``: column ``term``."""
    # The outermost words may be cut off.
    near = F.regexp_replace(F.concat_ws(" ", "before", "after"), r"^\S*|\S*$", "")
    seen = (values.where("value IS NOT NULL")
            .select("row", "digest", F.lower("value").alias("value"), F.array_distinct(F.split(F.lower(near), _BETWEEN)).alias("words")))
    often = (seen.groupBy("value").agg(F.count_distinct("row").alias("n_value"), F.count_distinct("digest").alias("texts"))
             .where(F.col("texts") >= LEAST_TEXTS).drop("texts"))
    beside = materialize(
        seen.join(often, "value").select("value", "n_value", "row", "digest", F.explode("words").alias("term"))
        .where("length(term) > 1").distinct(), "words-beside-values")
    total = docs.agg(F.count("*")).scalar()
    information = F.log2(total / F.col("n_value"))
    mutual = lambda n_term: F.log2(F.col("n_pair") * total / (F.col(n_term) * F.col("n_value")))
    # A word stands in at least as many texts as it does beside any value, which already rules out the common words.
    least = seen.select("row", F.explode("words").alias("term")).groupBy("term").agg(F.count_distinct("row").alias("n_beside"))
    pairs = materialize(
        beside.groupBy("value", "n_value", "term").agg(F.count("*").alias("n_pair")).where(F.col("n_pair") >= LEAST_TEXTS)
        .join(least, "term").where(mutual("n_beside") >= DISCLOSURE * information), "term-pairs")
    sightings = materialize(beside.join(pairs.select("value", "term"), ["value", "term"]).groupBy("value", "term", "digest")
                            .agg(F.count("*").alias("n")), "term-sightings")
    wordings = (docs.select(F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
                .join(sightings.select("digest").distinct(), "digest", "left_semi")
                .select("digest", F.posexplode(_wording(F.col("text"))).alias("function", "low")).distinct())
    evident = (sightings.join(wordings, "digest")
               .groupBy("value", "term", "function", "low").agg(F.sum("n").alias("n"))
               .groupBy("value", "term", "function").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.count("*").alias("texts"))
               .where((F.col("texts") >= LEAST_TEXTS) & (2 * F.col("most") <= F.col("all")))
               .select("value", "term").distinct())
    pairs = materialize(pairs.join(evident, ["value", "term"]), "evident-pairs")
    frequency = (docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), _BETWEEN))).alias("term"))
                 .join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term")))
    return pairs.join(frequency, "term").where(mutual("n_term") >= DISCLOSURE * information).select("term").distinct()


def _terms_by_text(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A pattern of the disclosing words that each text holds: id, terms."""
    held = (docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.split(F.lower(text_col), _BETWEEN))).alias("term"))
            .join(terms, "term", "left_semi").where("id IS NOT NULL"))
    listed = F.array_join(F.array_sort(F.collect_set("term")), "|")
    return held.groupBy("id").agg(F.concat(F.lit(f"(?iu)(?<!{_WORD})(?:"), listed, F.lit(f")(?!{_WORD})")).alias("terms"))


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and disclosing words in every row's whole text.

    Returns one row per row of ``docs`` (null text reads as empty): id, the
    number of spans of each kind, ``base_spans`` (of the patterns) and
    ``spans`` (with disclosing words), as ``kind:start:end`` in characters,
    ordered by kind and start and joined by commas.  Rows that repeat an id
    share their disclosing words; rows with a null id have none.  Further
    columns do not matter, and no rows give no rows.
    """
    values = materialize(protected_values(docs, id_col, text_col), "protected-values")
    terms = materialize(disclosing_terms(docs, values, text_col), "disclosing-terms")
    names = F.array(*(F.lit(k) for k in (*KINDS, "term")))
    spans = F.array_join(F.transform(
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("kind", "start", "end")))),
        lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k, kind: F.count_if((F.col("kind") == k) & F.col("value").isNotNull()).alias(f"n_{kind}")
    based = values.groupBy("row", "id", "digest").agg(*(count(k, kind) for k, kind in enumerate(KINDS)), spans.alias("base_spans"))
    if terms.isEmpty():
        return based.select(F.col("id").alias(id_col), *(f"n_{k}" for k in KINDS), "base_spans", F.col("base_spans").alias("spans"))
    by_text = materialize(_terms_by_text(docs, terms, id_col, text_col), "terms-by-text")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    texts = texts.join(by_text, "id").dropDuplicates(["id", "digest"]).withColumn("row", F.xxhash64("id", "digest"))
    further = (_spans(texts, [_cut(len(KINDS), F.col("terms"), F.col("text"), F.lit(True))])
               .groupBy("id", "digest").agg(spans.alias("term_spans")))
    return based.join(further, ["id", "digest"], "left").select(
        F.col("id").alias(id_col), *(f"n_{k}" for k in KINDS), "base_spans",
        F.concat_ws(",", F.nullif("base_spans", F.lit("")), F.nullif("term_spans", F.lit(""))).alias("spans"))


def _without(kind: str, text: Column) -> Column:
    """The text with each valid match of the kind replaced by the kind's name."""
    pattern = F.lit(KINDS[kind])
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda part, value: F.concat(
        part, F.when(value.isNull(), "").when(_valid(kind, value), f"[{kind.upper()}]").otherwise(value)))
    return F.when(F.regexp_like(text, F.lit(_NEEDED[kind])), F.array_join(parts, "")).otherwise(text)


def remove_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data generalised to its kind and disclosing words removed.

    Rows, columns and null texts stay as they are otherwise.  Further columns
    may have any name, and no rows give no rows.
    """
    values = materialize(protected_values(docs, id_col, text_col), "protected-values")
    terms = materialize(disclosing_terms(docs, values, text_col), "disclosing-terms")
    out = docs
    if not terms.isEmpty():
        by_text = materialize(_terms_by_text(docs, terms, id_col, text_col), "terms-by-text")
        text = F.col("doc")[text_col]
        # Whole rows travel as one column, so that their names can't clash with those of the join.
        out = (docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc")).join(by_text, "id", "left")
               .withColumn("doc", F.col("doc").withField(text_col, F.when(F.col("terms").isNull(), text).otherwise(
                   F.regexp_replace(text, F.col("terms"), F.lit("[REMOVED]"))))).select("doc.*"))
    for kind in ("email", "card", "phone", "ip"):
        out = out.withColumn(text_col, _without(kind, F.col(text_col)))
    return out.select(*docs.columns)


def find_private_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and the words that disclose it in all documents."""
    found = find_private(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"),
                        "spans")
