"""Who works with whom: artists credited together on the music charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.functions.expressions import strip_text
from bizframe.operators.analytics import materialize
from bizframe.operators.components import connected_components
from bizframe.plans.charts import clean, read_chart_entries


def artist_network(df: DataFrame) -> DataFrame:
    """Every credited artist with the number of their collaborators and their community.

    Two artists are linked if one chart row credits both.  A community holds all
    artists that can be reached from each other over any number of links and
    carries its smallest name; an artist without links is a community of one.
    """
    names = F.transform(F.split("artists", ","), lambda name: strip_text(name))
    credits = materialize(df.select("artists").distinct().select(F.array_distinct(F.filter(names, lambda n: n != "")).alias("credited"))
                          .where("size(credited) > 0").distinct(), "credits")
    artists = credits.select(F.explode("credited").alias("artist"))
    together = credits.where("size(credited) > 1").select(F.explode("credited").alias("artist"), "credited")
    collaborators = (together.select("artist", F.explode("credited").alias("other")).where("artist <> other").distinct()
                     .groupBy("artist").agg(F.count("*").alias("collaborators")))
    # Links to the first name of a row connect all its names.
    found = connected_components(together.select(F.col("artist").alias("a"), F.col("credited")[0].alias("b")))
    communities = materialize(
        artists.distinct().join(found.withColumnRenamed("id", "artist"), "artist", "left")
        .select("artist", F.coalesce("component", "artist").alias("community")), "communities")
    sizes = communities.groupBy("community").agg(F.count("*").alias("community_size"))
    return (communities.join(sizes, "community").join(collaborators, "artist", "left")
            .select("artist", F.coalesce("collaborators", F.lit(0).cast("long")).alias("collaborators"), "community", "community_size"))


def artist_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_network(clean(read_chart_entries(spark, data_dir)))
