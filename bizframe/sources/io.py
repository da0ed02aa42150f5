"""Sources and sinks: Parquet tables and delimited text.

Parquet is the storage format: scans prune columns and push filters, and
writes replace a whole folder so a rerun never appends twice.  Delimited
text is read and written with explicit dialect options, because Spark's
defaults trim padding on write and split doubled quotes on read.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from bizframe.sources.quoted import quoted_records

# Text tokens read as missing values by ``read_csv_inferred`` (compared
# ignoring case), as common data-frame libraries do.
DEFAULT_NA_TOKENS = ("", "NA", "N/A", "null", "nan")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, schema: StructType | None = None,
                mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Store ``df`` as Parquet at ``path``, replacing what is there.

    With ``schema`` the rows are first conformed to it (columns by name,
    values cast to the declared types), like inserting into a typed table.
    Never write to a path that the same plan reads; write the new version
    to a new location instead.
    """
    out = df.to(schema) if schema is not None else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> str:
    """Write headed comma-separated text without a row index.

    Fields are quoted when needed with inner quotes doubled, padding is
    kept (Spark trims it by default), nulls are empty unquoted fields and
    empty text is ``""``.  ``single_file`` funnels all rows through one
    task; use it only for small summaries.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", timestamp_format)
     .option("timestampNTZFormat", timestamp_format)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Read headed comma-separated text with every column as a string.

    ``columns`` states the header, so that a folder without rows can be read.
    """
    reader = spark.read
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return (reader.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("inferSchema", False)
            .csv(path))


# Candidate types for inference, narrowest first.
_INFER_ORDER = ("bigint", "double", "timestamp_ntz", "string")


def _castable(c, dtype: str):
    if dtype == "timestamp_ntz":
        return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull() | \
            F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).isNotNull()
    if dtype == "double":
        return c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    if dtype == "bigint":
        return c.rlike(r"^\s*[+-]?[0-9]+\s*$") & c.try_cast("bigint").isNotNull()
    return F.lit(True)


def _convert(c, dtype: str):
    if dtype == "timestamp_ntz":
        return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
                          F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))).cast("timestamp_ntz")
    if dtype == "double":
        return F.trim(c).try_cast("double")
    if dtype == "bigint":
        return F.trim(c).try_cast("bigint")
    return c


def read_csv_inferred(spark: SparkSession, path: str,
                      na_values: Iterable[str] = DEFAULT_NA_TOKENS,
                      infer: bool = True, multi_line: bool = False, columns: Sequence[str] | None = None,
                      text: Sequence[str] = ()) -> DataFrame:
    """Read headed delimited text, turn missing-value tokens into nulls and
    give each column the narrowest type all its values read as.

    Tokens are compared ignoring case.  Inference is one aggregate pass of
    conditional counts over all columns (integer, then double, then
    timestamp, else text); the rows themselves stay on the executors.  Columns
    in ``text``, such as ids with leading zeros, stay text.  Fields that hold
    line breaks need ``multi_line``, which reads each file in one task.
    """
    raw = read_csv_text(spark, path, multi_line, columns)
    tokens = [t.lower() for t in na_values]
    cleaned = raw.select(*[F.when(~F.lower(F.col(f"`{c}`")).isin(tokens), F.col(f"`{c}`")).alias(c)
                           for c in raw.columns])
    if not infer:
        return cleaned
    checks = []
    for i, c in enumerate(cleaned.columns):
        checks.append(F.count(f"`{c}`").alias(f"c{i}_values"))
        for t in _INFER_ORDER[:-1]:
            checks.append(F.count_if(F.col(f"`{c}`").isNotNull() & ~_castable(F.col(f"`{c}`"), t))
                          .alias(f"c{i}_{t}"))
    bad = cleaned.agg(*checks).first()
    types = dict.fromkeys(text, "string")
    for i, c in enumerate(cleaned.columns):
        if c in types or not bad[f"c{i}_values"]:
            types[c] = "string"
            continue
        types[c] = next(t for t in _INFER_ORDER if t == "string" or bad[f"c{i}_{t}"] == 0)
    return cleaned.select(*[_convert(F.col(f"`{c}`"), types[c]).alias(c) for c in cleaned.columns])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   encoding: str = "windows-1252", null_token: str = "\\N",
                   corrupt_col: str = "_malformed", stage_path: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Read delimited text by column position into a declared schema.

    The header line is skipped, not matched by name.  Every field may be
    quoted with doubled inner quotes and may hold line breaks; ``null_token``
    marks nulls so they stay apart from empty text.  Returns ``(rows,
    malformed)``: lines whose field count or values do not fit the schema
    are reported in ``malformed`` (one row per line, its raw text) and left
    out of ``rows``.  Many tasks share one file (see ``quoted_records``).

    With ``stage_path`` the parsed lines are stored there once as Parquet
    and both results read that table: the text is parsed a single time, and
    queries touching only the malformed-line column (which Spark refuses on
    raw text) work.
    """
    cp1252 = encoding.lower().replace("_", "-") in ("windows-1252", "cp1252")
    with_corrupt = StructType(list(schema.fields) + [StructField(corrupt_col, StringType(), True)])
    options = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": null_token, "emptyValue": "",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_col}
    df = (quoted_records(spark, path, "ISO-8859-1" if cp1252 else encoding)
          .select(F.from_csv("record", with_corrupt.toDDL(), options).alias("fields")).select("fields.*"))
    if stage_path is not None:
        df.write.mode("overwrite").parquet(stage_path)
        df = spark.read.parquet(stage_path)
    rows = df.where(F.col(corrupt_col).isNull()).drop(corrupt_col)
    if cp1252:
        rows = rows.withColumns({f.name: latin1_to_cp1252(F.col(f.name)) for f in schema.fields
                                 if isinstance(f.dataType, StringType)})
    malformed = df.where(F.col(corrupt_col).isNotNull()).select(F.col(corrupt_col).alias("line"))
    return rows, malformed


def _cp1252_table() -> tuple[str, str]:
    """Characters that windows-1252 places on bytes 0x80-0x9F, paired with
    the ISO-8859-1 characters those bytes read as.  Built from Python's
    codec, so the table is the standard one."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


def latin1_to_cp1252(c):
    """Repair text read as ISO-8859-1 from a windows-1252 file.

    The two encodings differ only on bytes 0x80-0x9F, so one character
    translation restores every character; Spark's CSV reader accepts only a
    fixed list of charsets that excludes windows-1252.
    """
    src, dst = _cp1252_table()
    return F.translate(c, src, dst)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
