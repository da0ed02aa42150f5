"""Header, type and missing-value cleaning steps.

All steps are narrow projections or filters, so a chain of them compiles
into one whole-stage-codegen span next to the scan; the only shuffle in this
module is ``distinct_rows``.
"""

from __future__ import annotations

from typing import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizframe.functions.expressions import strip_text


def normalize_headers(df: DataFrame, strip: bool = False, title: bool = False,
                      underscores: bool = False) -> DataFrame:
    """Rename every column by up to three rules, applied in order: strip
    surrounding whitespace, title-case, replace spaces by underscores.
    Raises when two columns would get the same name."""
    names = []
    for name in df.columns:
        new = name
        if strip:
            new = new.strip()
        if title:
            new = _title(new)
        if underscores:
            new = new.replace(" ", "_")
        names.append(new)
    if len(set(names)) != len(names):
        raise ValueError(f"header normalisation makes duplicate names: {names}")
    return df.toDF(*names)


def _title(text: str) -> str:
    out, prev_letter = [], False
    for ch in text:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names absent from the frame are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def coerce_columns(df: DataFrame, spec: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply one conversion per column in a single projection, skipping
    columns the frame does not have."""
    present = {name: fn(F.col(name)) for name, fn in spec.items() if name in df.columns}
    return df.withColumns(present) if present else df


def sentinel_to_null(df: DataFrame, sentinels: Iterable[str],
                     subset: Iterable[str] | None = None) -> DataFrame:
    """Turn marker strings (such as ``'Nan'`` or ``''``) into nulls, on text
    columns only."""
    markers = list(sentinels)
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cols = [c for c in (subset or df.columns) if c in text_cols]
    return df.withColumns({c: F.when(~F.col(c).isin(markers), F.col(c)) for c in cols})


def drop_missing(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any listed column (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with constants, per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if c in df.columns})


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal.  Partial
    aggregation removes most repeats before the shuffle."""
    return df.distinct()


def split_explode(df: DataFrame, column: str, out: str, sep: str = ",", trim: bool = True) -> DataFrame:
    """One row per piece of ``column`` split at every ``sep`` (a literal
    separator); empty pieces are kept as empty text.  With ``trim`` the
    pieces lose surrounding whitespace.  A null ``column`` gives one row
    with a null piece."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    piece = F.explode_outer(F.split(F.col(column), pattern, -1))
    exploded = df.select("*", piece.alias(out))
    return exploded.withColumn(out, strip_text(F.col(out))) if trim else exploded
