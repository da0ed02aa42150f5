"""Music-chart analyses over daily top-50 snapshots per country.

``clean`` types the text export once: headers are stripped and renamed,
numbers and dates parsed leniently (bad values become null, never the text
``'nan'``), the missing country of the global chart becomes ``'N/A'`` and
rows without a song name or artists are dropped.  Every ranking is a mean of
``song_popularity`` over snapshot rows; ties are broken by the key
ascending and groups whose popularity is all null rank last.

Physical shape: per-country and per-artist rankings are one aggregate
followed by a ``row_number`` window that Spark plans as a
``WindowGroupLimit`` before and after the shuffle, so each country's top k
is found in one pass instead of one scan per country.  A song holding a
tenth of all rows only inflates partial aggregates, which combine per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.functions.expressions import (approx_distinct, month_bucket, parse_iso_datetime, safe_percent,
                                            to_boolean, to_whole_number)
from bizframe.operators.analytics import first_n, materialize, mean_desc_then, top_k, top_k_per_group
from bizframe.operators.cleaning import normalize_headers, rename_columns, split_explode
from bizframe.operators.quality import null_profile
from bizframe.session import run_folder
from bizframe.sources.io import read_table, union_all, write_table

# Export header -> analysis column name.
RENAMES = {
    "name": "song_name",
    "daily_rank": "daily_rank_top50list",
    "daily_movement": "daily_rank_movement",
    "weekly_movement": "weekly_rank_movement",
    "snapshot_date": "snapshot_date_fromAPI",
    "popularity": "song_popularity",
    "duration_ms": "duration_milliseconds",
    "energy": "energy_song_activity_level",
    "key": "song_key",
    "loudness": "loudness_dB",
    "mode": "mode_major_minor",
    "valence": "valence_positiveness",
    "tempo": "tempo_BPM",
}

INTEGER_COLUMNS = ["daily_rank_top50list", "daily_rank_movement", "weekly_rank_movement",
                   "song_popularity", "duration_milliseconds", "song_key", "mode_major_minor",
                   "time_signature"]
TIME_COLUMNS = ["snapshot_date_fromAPI", "album_release_date"]
DOUBLE_COLUMNS = ["danceability", "energy_song_activity_level", "loudness_dB", "speechiness",
                  "acousticness", "instrumentalness", "liveness", "valence_positiveness", "tempo_BPM"]

CLEAN_COLUMNS = ["spotify_id", "song_name", "artists", "daily_rank_top50list", "daily_rank_movement",
                 "weekly_rank_movement", "country", "snapshot_date_fromAPI", "song_popularity",
                 "is_explicit", "duration_milliseconds", "album_name", "album_release_date",
                 "danceability", "energy_song_activity_level", "song_key", "loudness_dB",
                 "mode_major_minor", "speechiness", "acousticness", "instrumentalness", "liveness",
                 "valence_positiveness", "tempo_BPM", "time_signature"]

# Countries of the per-country reports unless the caller lists others.
DEFAULT_COUNTRIES = ("US", "HK", "IN", "FR", "JP", "BR")

GLOBAL_CHART = "N/A"


def read_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_entries")


def type_rows(raw: DataFrame) -> DataFrame:
    """Headers stripped and renamed, columns typed, country filled; no rows
    removed.  Works row by row, so it also types streamed rows."""
    df = rename_columns(normalize_headers(raw, strip=True), RENAMES)
    typed = {}
    for c in INTEGER_COLUMNS:
        typed[c] = to_whole_number(F.col(c).cast("string"), "int")
    for c in TIME_COLUMNS:
        typed[c] = parse_iso_datetime(F.col(c).cast("string"), allow_time=False)
    for c in DOUBLE_COLUMNS:
        typed[c] = F.col(c).cast("double")
    typed["is_explicit"] = to_boolean(F.col("is_explicit").cast("string"))
    typed["country"] = F.coalesce(F.col("country"), F.lit(GLOBAL_CHART))
    return df.withColumns(typed).select(*CLEAN_COLUMNS)


def keep_rows(typed: DataFrame) -> DataFrame:
    """Drop rows without a song name or artists."""
    return typed.where(F.col("song_name").isNotNull() & F.col("artists").isNotNull())


def clean(raw: DataFrame) -> DataFrame:
    """The cleaned chart rows (repeats kept)."""
    return keep_rows(type_rows(raw))


# ---------------------------------------------------------------- profile


def profile(df: DataFrame) -> DataFrame:
    """(metric, item, n): nulls per column, repeated rows, and frequencies
    of country and release date.

    Four small aggregates over the same rows: the null counts are one
    global aggregate, repeated rows a distinct count over whole-row structs
    (compared in Spark's binary row form), and the two frequency tables read
    only their own column thanks to column pruning."""
    nulls = null_profile(df).select(F.lit("null_count").alias("metric"), F.col("column_name").alias("item"),
                                    F.col("n_null").cast("bigint").alias("n"))
    dups = df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in df.columns])))
                  .alias("n")).select(F.lit("duplicate_rows").alias("metric"), F.lit("").alias("item"),
                                      F.col("n").cast("bigint"))
    countries = df.groupBy("country").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("country").alias("metric"), F.col("country").alias("item"), "n")
    release = F.coalesce(F.date_format("album_release_date", "yyyy-MM-dd"), F.lit(GLOBAL_CHART))
    releases = df.groupBy(release.alias("item")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("album_release_date").alias("metric"), "item", "n")
    return union_all([nulls, dups, countries, releases])


def countries(df: DataFrame) -> DataFrame:
    """Distinct country values with how many there are."""
    # Distinct countries are few (one per chart), so the count is a window
    # over the distinct rows rather than a second pass over the table.
    distinct = df.select("country").distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return distinct.select("country", n.cast("bigint").alias("n_countries"))


def rank_movement_consistency(df: DataFrame) -> DataFrame:
    """Chart rows whose daily movement disagrees with the song's rank the day
    before in the same country, wherever that row stands in the table.  Rows
    without such a day before, or without a date or movement, are not judged."""
    key = ["spotify_id", "country", "snapshot_date_fromAPI"]
    rows = (df.where(F.col("daily_rank_movement").isNotNull() & F.col("snapshot_date_fromAPI").isNotNull())
            .groupBy(*key, "daily_rank_top50list", "daily_rank_movement").agg(F.count(F.lit(1)).alias("chart_rows")))
    before = (df.groupBy("spotify_id", "country", (F.col("snapshot_date_fromAPI") + F.expr("INTERVAL 1 DAY")).alias(key[2]))
              .agg(F.array_sort(F.collect_set("daily_rank_top50list")).alias("previous_ranks")))
    expected = F.col("daily_rank_top50list") + F.col("daily_rank_movement")
    return (rows.join(before, key).withColumn("expected_previous_rank", expected)
            .where(~F.array_contains("previous_ranks", F.col("expected_previous_rank")))
            .select(*key, "daily_rank_top50list", "daily_rank_movement", "expected_previous_rank", "previous_ranks", "chart_rows"))


# ---------------------------------------------------------------- rankings


def _mean(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg("song_popularity").cast("double").alias("song_popularity"))


def top_songs_by_country(df: DataFrame, countries_: Sequence[str] = DEFAULT_COUNTRIES, k: int = 10) -> DataFrame:
    """Per listed country, the k titles with the highest mean popularity
    (songs keyed by title only)."""
    means = _mean(df.where(F.col("country").isin(list(countries_))), ["country", "song_name"])
    return top_k_per_group(means, ["country"], k, mean_desc_then("song_name", "song_popularity"))


def top_songs(df: DataFrame, k: int = 10) -> DataFrame:
    """The k ``title - artists`` keys with the highest mean popularity."""
    keyed = df.withColumn("song_artists", F.concat(F.col("song_name"), F.lit(" - "), F.col("artists")))
    return top_k(_mean(keyed, ["song_artists"]), k, mean_desc_then("song_artists", "song_popularity"))


def artist_rows(df: DataFrame, trim: bool = True) -> DataFrame:
    """One row per credited artist: artists split at every comma, pieces
    stripped of surrounding whitespace (or kept exactly with ``trim=False``)."""
    return split_explode(df.select(*CLEAN_COLUMNS), "artists", "artist", ",", trim)


def top_artists(df: DataFrame, k: int = 10, trim: bool = True) -> DataFrame:
    means = _mean(artist_rows(df, trim).select("artist", "song_popularity"), ["artist"])
    return top_k(means, k, mean_desc_then("artist", "song_popularity"))


def distinct_artists(df: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct credited artists with their first chart date; with ``n``,
    only the n that appeared first."""
    rows = artist_rows(df).select("artist", "snapshot_date_fromAPI")
    return first_n(rows, "artist", "snapshot_date_fromAPI", n)


def artist_top_songs(df: DataFrame, artist: str, countries_: Sequence[str] = DEFAULT_COUNTRIES,
                     k: int = 5) -> DataFrame:
    """One artist's top k titles per listed country (artist names compared
    exactly after stripping both sides)."""
    rows = (artist_rows(df).where((F.col("artist") == F.lit(artist.strip()))
                                  & F.col("country").isin(list(countries_))))
    means = _mean(rows, ["country", "song_name"])
    return top_k_per_group(means, ["country"], k, mean_desc_then("song_name", "song_popularity"))


def most_charted_artist(df: DataFrame) -> str | None:
    """The artist credited on the most chart rows (ties by name); one value
    reaches the driver."""
    row = (artist_rows(df).groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("artist")).first())
    return row["artist"] if row else None


def top_artists_by_country(df: DataFrame, k: int = 5) -> DataFrame:
    means = _mean(artist_rows(df).select("country", "artist", "song_popularity"), ["country", "artist"])
    out = top_k_per_group(means, ["country"], k, mean_desc_then("artist", "song_popularity"), "artist_rank")
    return out.select("country", "artist", "song_popularity", F.col("artist_rank").cast("int"))


def song_days_on_chart(df: DataFrame) -> DataFrame:
    """Rows, distinct days, best rank and first and last day per (song, country)."""
    d = F.col("snapshot_date_fromAPI")
    return df.groupBy("spotify_id", "country").agg(
        F.count(F.lit(1)).alias("chart_rows"), F.count_distinct(d).alias("chart_days"),
        F.min("daily_rank_top50list").alias("best_rank"), F.min(d).alias("first_day"), F.max(d).alias("last_day"))


def approx_distinct_songs(df: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct songs per country and month (HLL sketch)."""
    return (df.groupBy("country", month_bucket("snapshot_date_fromAPI").alias("chart_month"))
            .agg(approx_distinct("spotify_id", lg_k).alias("approx_songs")))


def explicit_share_by_country(df: DataFrame) -> DataFrame:
    agg = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("chart_rows"),
        F.count_if(F.col("is_explicit")).alias("explicit_rows"),
        F.count("is_explicit").alias("known_rows"))
    return agg.select("country", "chart_rows", "explicit_rows", "known_rows",
                      safe_percent("explicit_rows", "known_rows", 2, "decimal(10,2)").alias("explicit_percent"))


# ---------------------------------------------------------------- report


def report(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean once and store the cleaned rows, then store the six standard
    results computed from the stored cleaned table.  Returns (query_name,
    row_count) per stored table; a rerun replaces every table."""
    spark = raw.sparkSession
    cleaned_path = write_table(clean(raw), f"{out_dir}/charts_clean")
    cleaned = spark.read.parquet(cleaned_path)
    results = {
        "charts_profile": profile(cleaned),
        "charts_countries": countries(cleaned),
        "charts_top_songs_by_country": top_songs_by_country(cleaned),
        "charts_top_songs": top_songs(cleaned),
        "charts_top_artists": top_artists(cleaned),
        "charts_distinct_artists": distinct_artists(cleaned),
    }
    paths = {"charts_clean": cleaned_path}
    for name, df in results.items():
        paths[name] = write_table(df, f"{out_dir}/{name}")
    return union_all([spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(n).alias("query_name"), "row_count") for n, p in paths.items()])


# ---------------------------------------------------------------- jobs
# Each ``*_job(spark, data_dir)`` reads the raw tables from ``data_dir`` and
# returns the analysis of the same name above with its default parameters.


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned chart rows as a lazy plan over the raw table."""
    return clean(read_chart_entries(spark, data_dir))


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and store the cleaned table (replacing an earlier
    run's); returns the stored table."""
    path = write_table(cleaned(spark, data_dir), run_folder(spark, "charts_clean"))
    return spark.read.parquet(path)


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(materialize(cleaned(spark, data_dir), "charts_clean"))


def countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries(cleaned(spark, data_dir))


def top_songs_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs_by_country(cleaned(spark, data_dir))


def top_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs(cleaned(spark, data_dir))


def artist_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_rows(cleaned(spark, data_dir))


def top_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(cleaned(spark, data_dir))


def top_artists_untrimmed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(cleaned(spark, data_dir), trim=False)


def distinct_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_artists(cleaned(spark, data_dir))


def artist_top_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top songs per default country of the artist with the most chart rows."""
    df = cleaned(spark, data_dir)
    artist = most_charted_artist(df) or ""
    return artist_top_songs(df, artist)


def top_artists_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists_by_country(cleaned(spark, data_dir))


def song_days_on_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_days_on_chart(cleaned(spark, data_dir))


def approx_distinct_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_songs(cleaned(spark, data_dir))


def explicit_share_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explicit_share_by_country(cleaned(spark, data_dir))


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(read_chart_entries(spark, data_dir), run_folder(spark, "charts_report"))


def rank_movement_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_movement_consistency(cleaned(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statement of the cleaned rows' per-song country summary.

_CLEAN_SQL = """
SELECT spotify_id, name AS song_name, artists, coalesce(country, 'N/A') AS country,
       CASE WHEN regexp_full_match(trim(snapshot_date), '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(trim(snapshot_date) AS TIMESTAMP) END AS snapshot_date_fromAPI,
       daily_rank AS daily_rank_top50list,
       CASE WHEN regexp_full_match(trim(popularity), '[+-]?[0-9]+(\\.0*)?')
            THEN CAST(CAST(trim(popularity) AS DECIMAL(38,10)) AS INTEGER) END AS song_popularity
FROM chart_entries WHERE name IS NOT NULL AND artists IS NOT NULL
"""

SONG_DAYS_ON_CHART_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT spotify_id, country, count(*) AS chart_rows, count(DISTINCT snapshot_date_fromAPI) AS chart_days,
       min(daily_rank_top50list) AS best_rank, min(snapshot_date_fromAPI) AS first_day,
       max(snapshot_date_fromAPI) AS last_day
FROM c GROUP BY spotify_id, country
"""

TOP_SONGS_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT song_name || ' - ' || artists AS song_artists, avg(song_popularity) AS song_popularity
FROM c GROUP BY 1 ORDER BY song_popularity DESC NULLS LAST, song_artists ASC LIMIT 10
"""

TOP_SONGS_BY_COUNTRY_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
m AS (SELECT country, song_name, avg(song_popularity) AS song_popularity FROM c
      WHERE country IN ('US', 'HK', 'IN', 'FR', 'JP', 'BR') GROUP BY country, song_name),
r AS (SELECT *, row_number() OVER (PARTITION BY country
                                   ORDER BY song_popularity DESC NULLS LAST, song_name ASC) AS rn FROM m)
SELECT country, song_name, song_popularity FROM r WHERE rn <= 10
"""

EXPLICIT_SHARE_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT coalesce(country, 'N/A') AS country,
         CASE lower(trim(is_explicit)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS e
  FROM chart_entries WHERE name IS NOT NULL AND artists IS NOT NULL),
a AS (SELECT country, count(*) AS n, count(*) FILTER (WHERE e) AS x, count(e) AS k FROM c GROUP BY country)
SELECT country, CAST(n AS BIGINT) AS chart_rows, CAST(x AS BIGINT) AS explicit_rows, CAST(k AS BIGINT) AS known_rows,
       CAST(CASE WHEN k > 0 THEN ((2 * 10000 * x + k) // (2 * k)) / 100 END AS DECIMAL(10,2)) AS explicit_percent
FROM a
"""

COUNTRIES_SQL = """
WITH d AS (SELECT DISTINCT coalesce(country, 'N/A') AS country FROM chart_entries
           WHERE name IS NOT NULL AND artists IS NOT NULL)
SELECT country, (SELECT count(*) FROM d) AS n_countries FROM d
"""
