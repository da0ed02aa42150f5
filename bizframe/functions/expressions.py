"""Scalar column expressions.

Each function returns a native Spark ``Column`` so it runs inside whole-stage
code generation on the executors; nothing here calls Python per row.  The
lenient parsers guard their input with a regular expression and then use a
``try_*`` constructor, so bad text becomes null instead of failing the job
under ANSI mode, and odd text never half-parses (``'12d'`` is not 12).
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Number text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Thousands separators and currency signs are
# not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ---------------------------------------------------------------- text


def strip_text(c: ColumnOrName, all_whitespace: bool = True) -> Column:
    """Remove leading and trailing whitespace.

    ``all_whitespace=True`` strips every Unicode whitespace character, as a
    scripting language's ``strip()`` does; ``False`` strips only spaces, as
    SQL ``TRIM`` does.
    """
    c = col(c)
    if not all_whitespace:
        return F.trim(c)
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def is_blank(c: ColumnOrName) -> Column:
    """Null, or empty once leading and trailing spaces are removed."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case a letter at the start or after any non-letter; lower-case
    every other letter (``"kristi rush md"`` -> ``"Kristi Rush Md"`` and
    ``"bo o'neil"`` -> ``"Bo O'Neil"``).

    ``initcap`` only capitalises after spaces, so the text is split in front
    of every letter that follows a non-letter; each piece then starts with
    the only letter that must be upper-cased.
    """
    pieces = F.split(col(c), r"(?<=\P{L})(?=\p{L})", -1)
    fixed = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(fixed, "")


def canonicalize_labels(c: ColumnOrName, mapping: Mapping[str, Iterable[str]],
                        default: Column | str | None = None,
                        keep_others: bool = False) -> Column:
    """Map spelling variants to one label.

    ``mapping`` is ``{label: variants}``; variants are compared after
    trimming spaces and lower-casing both sides.  Values matching no
    variant become ``default``, or stay as they are when ``keep_others``.
    """
    c = col(c)
    key = F.lower(F.trim(c))
    expr = None
    for label, variants in mapping.items():
        cond = key.isin([v.strip().lower() for v in variants])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if keep_others:
        fallback = c
    elif default is None:
        fallback = F.lit(None).cast("string")
    else:
        fallback = F.lit(default) if isinstance(default, str) else default
    return fallback if expr is None else expr.otherwise(fallback)


def empty_to_null(c: ColumnOrName) -> Column:
    """Exactly empty text becomes null; anything else is kept as stored."""
    c = col(c)
    return F.when(c != F.lit(""), c)


# ---------------------------------------------------------------- numbers


def to_number(c: ColumnOrName, dtype: str = "decimal(18,2)") -> Column:
    """Trimmed plain number text to ``dtype``; anything else is null.

    ``'1,200'``, ``'$5'``, ``'NaN'``, ``'abc'`` and empty text give null.
    Decimals round half away from zero to the target scale.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def to_whole_number(c: ColumnOrName, dtype: str = "int") -> Column:
    """Trimmed number text with no non-zero fraction to an integer type.

    ``'57'`` and ``'57.0'`` give 57; ``'57.5'``, ``'NEW'``, ``'n/a'`` and
    empty text give null, as do values outside the target type.
    """
    t = F.trim(col(c))
    exact = to_number(t, "decimal(38,10)")
    general = F.when(exact == F.floor(exact), exact.try_cast(dtype))
    # Plain integer text, the common case, skips the decimal parse.
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast(dtype)).otherwise(general)


def leading_number(c: ColumnOrName, dtype: str = "decimal(12,2)",
                   default: object = 0) -> Column:
    """The number at the start of text such as ``'120 miles'``.

    Leading spaces are skipped; digits with an optional decimal part are
    read, so ``'1,200 km'`` gives 1.  Text without a leading number gives
    ``default``; null stays null, and a number too large for ``dtype`` is null.
    """
    c = col(c)
    digits = F.regexp_extract(c, r"^\s*([0-9]+(\.[0-9]+)?)", 1)
    return F.when(digits == F.lit(""), F.lit(default).cast(dtype)).otherwise(digits.try_cast(dtype))


def distance_to_km(c: ColumnOrName) -> Column:
    """Distance text to kilometres: the leading number rounded half away
    from zero to 2 places, times 1.609 when the text says ``miles`` in any
    case.  Result type decimal(16,5); null when the distance does not fit."""
    c = col(c)
    n = leading_number(c, "decimal(20,2)")
    km = F.when(F.lower(c).contains("miles"), n * F.lit(Decimal("1.609"))).otherwise(n)
    return km.try_cast("decimal(16,5)")


def net_revenue(qty: ColumnOrName, price: ColumnOrName, discount_pct: ColumnOrName) -> Column:
    """Quantity x price x (1 - discount/100), exact decimal.

    Null when any input is null.  Multiplying by the decimal 0.01 keeps the
    result at decimal(37,6) for decimal(10,2) prices and decimal(5,2)
    discounts, so sums are exact.
    """
    rate = F.lit(1) - col(discount_pct) * F.lit(Decimal("0.01"))
    return col(qty).cast("decimal(10,0)") * col(price) * rate


def exact_ratio(num: ColumnOrName, den: ColumnOrName, scale: int = 2,
                dtype: str | None = None) -> Column:
    """num / den rounded once, half away from zero, to ``scale`` places; null when den is 0.

    Both sides are exact decimals, and the quotient comes from one whole
    division of (2 x num x 10^scale + den) by (2 x den), so no intermediate
    rounding can tip the last place.
    """
    n, d = col(num).cast("decimal(28,6)"), col(den).cast("decimal(28,6)")
    size = F.abs(d)
    units = F.call_function("div", F.abs(n) * F.lit(Decimal(2 * 10 ** scale)) + size, size * F.lit(Decimal(2)))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return F.when(d != 0, signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(dtype or f"decimal(38,{scale})")


def safe_percent(num: ColumnOrName, den: ColumnOrName, scale: int = 2,
                 dtype: str | None = None) -> Column:
    """100 x num / den rounded half away from zero; null when den is 0."""
    return exact_ratio(col(num).cast("decimal(26,6)") * F.lit(100), den, scale, dtype)


# ---------------------------------------------------------------- dates


def _ymd_hms(y: Column, m: Column, d: Column, hh: Column | None = None,
             mi: Column | None = None, ss: Column | None = None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
        (hh if hh is not None else zero).try_cast("int"),
        (mi if mi is not None else zero).try_cast("int"),
        (ss if ss is not None else zero).try_cast("decimal(8,6)"),
    )


ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_iso_date(c: ColumnOrName) -> Column:
    """Trimmed ``yyyy-MM-dd`` naming a real date, as a date; else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_iso_datetime(c: ColumnOrName, allow_time: bool = True) -> Column:
    """Trimmed ``yyyy-MM-dd`` (and, when allowed, ``yyyy-MM-dd HH:mm:ss``)
    naming a real date and time, as timestamp_ntz; anything else is null.
    Feb 30, ``'2019'`` alone and other layouts give null.

    Date-only text goes through Spark's strict date parser; text with a
    time is split into its fields and assembled, which stays independent
    of the session time zone.
    """
    t = F.trim(col(c))
    date_only = parse_iso_date(t).cast("timestamp_ntz")
    if not allow_time:
        return date_only
    p = ISO_DATETIME_PATTERN
    parts = [F.regexp_extract(t, p, i) for i in range(1, 7)]
    with_time = F.when(t.rlike(p), _ymd_hms(*parts))
    return F.coalesce(date_only, with_time)


def parse_date_multi(c: ColumnOrName) -> Column:
    """Trimmed ``yyyy-MM-dd`` or ``yyyy/MM/dd`` naming a real date, as a
    date; other layouts, empty text and words give null."""
    t = F.trim(col(c))
    slashed = r"^\d{4}/\d{2}/\d{2}$"
    return F.coalesce(parse_iso_date(t),
                      F.when(t.rlike(slashed), F.try_to_date(t, "yyyy/MM/dd")))


# month/day/year hour:minute with optional :second, numbers unpadded.
MDY_HM_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?$"


def parse_mdy_datetime(c: ColumnOrName) -> Column:
    """``M/d/yyyy H:mm[:ss]`` as timestamp_ntz; empty or unreadable text is
    null.  Spark's ``MM/dd`` patterns reject one-digit fields, so the parts
    are extracted and assembled with ``try_make_timestamp_ntz``."""
    t = col(c)
    p = MDY_HM_PATTERN
    parts = [F.regexp_extract(t, p, i) for i in range(1, 7)]
    sec = F.when(parts[5] != F.lit(""), parts[5]).otherwise(F.lit("0"))
    return F.when(t.rlike(p), _ymd_hms(parts[2], parts[0], parts[1], parts[3], parts[4], sec))


def to_boolean(c: ColumnOrName) -> Column:
    """``'true'``/``'false'`` ignoring case and surrounding spaces; anything
    else, including null, is null."""
    t = F.lower(F.trim(col(c)))
    return F.when(t == F.lit("true"), F.lit(True)).when(t == F.lit("false"), F.lit(False))


def month_bucket(c: ColumnOrName) -> Column:
    """Calendar month as ``yyyy-MM`` text; null stays null."""
    return F.date_format(col(c), "yyyy-MM")


def year_range(c: ColumnOrName, year: int) -> Column:
    """``c`` falls in calendar ``year``, written as a range so the filter
    reaches the Parquet scan as two pushed predicates."""
    import datetime as _dt

    return (col(c) >= F.lit(_dt.date(year, 1, 1))) & (col(c) < F.lit(_dt.date(year + 1, 1, 1)))


def concat_or_empty(*cols: ColumnOrName, sep: str = " ") -> Column:
    """Join text with ``sep``, a null part counting as empty text (the
    separator is kept)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(col(c), F.lit("")))
    return F.concat(*parts)


def approx_distinct(c: ColumnOrName, lg_k: int = 16) -> Column:
    """Estimated number of distinct non-null values (aggregate).

    Uses an HLL sketch with 2^lg_k buckets (relative standard error about
    1.04 / sqrt(2^lg_k), 0.4% at the default).  Small groups stay in the
    sketch's exact list mode, so they are counted without collisions;
    sketches merge across tasks, so a hot group never needs one task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col(c), lg_k)).cast("double")


def to_datetime(c: ColumnOrName, formats: Iterable[str] = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")) -> Column:
    """Lenient parse over an ordered list of layouts: the first layout that
    reads the trimmed text wins; text no layout reads is null.  Layouts are
    Spark datetime patterns; the result is timestamp_ntz."""
    t = F.trim(col(c))
    parsed = [F.try_to_timestamp(t, F.lit(f)) for f in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")
