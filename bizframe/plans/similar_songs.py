"""Songs that sound alike: a recommendation list for every charting song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.operators.analytics import materialize, top_k_per_group
from bizframe.operators.nearest import nearest_points
from bizframe.plans.charts import clean, read_chart_entries

MEASURES = ["danceability", "energy_song_activity_level", "speechiness", "acousticness", "instrumentalness", "liveness",
            "valence_positiveness"]


def similar_songs(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs nearest to each song by its mean audio measures.

    Songs that lack a measure are left out.  Any number of songs may share one
    profile: profiles are compared once, and each carries as many of its songs
    as a list can need.
    """
    means = [F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in MEASURES]
    songs = materialize(df.groupBy("spotify_id").agg(*means).where(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES)), "songs")
    profiles = materialize(
        top_k_per_group(songs, MEASURES, k + 1, [F.asc("spotify_id")]).groupBy(*MEASURES)
        .agg(F.sort_array(F.collect_list("spotify_id")).alias("songs")).withColumn("id", F.col("songs")[0]), "profiles")
    near = nearest_points(profiles.select("id", F.array(*MEASURES).alias("point")), k + 1)
    others = profiles.select(F.col("id").alias("near_id"), "songs")
    lists = (near.join(others, "near_id").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("distance", "songs"))).alias("near"))
             .select("id", F.flatten(F.transform("near", lambda n: F.transform(n["songs"], lambda s: F.struct(
                 s.alias("similar_id"), n["distance"].alias("distance"))))).alias("similar")))
    of_songs = songs.join(profiles.select("id", *MEASURES), MEASURES).join(lists, "id")
    chosen = F.slice(F.filter("similar", lambda s: s["similar_id"] != F.col("spotify_id")), 1, k)
    return (of_songs.select("spotify_id", F.posexplode(chosen).alias("place", "s"))
            .select("spotify_id", "s.similar_id", "s.distance", (F.col("place") + 1).alias("similar_rank")))


def similar_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_songs(clean(read_chart_entries(spark, data_dir)))
