"""Reports on artists and their songs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import empty_to_null, fold
from playmart.functions.values import zero_if_null
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join
from playmart.scratch import ScratchDir


def artist_summary(artists: DataFrame, songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Summarize song counts, release year range and play counts for each artist with songs."""
    play_counts = plays.filter(F.col("song_id").isNotNull()).groupBy("song_id").count()
    known_year = F.when(F.col("year") > 0, F.col("year"))
    metrics = (
        songs.join(play_counts, "song_id", "left")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("n_songs"),
            F.min(known_year).alias("first_year"),
            F.max(known_year).alias("last_year"),
            zero_if_null(F.sum("count")).alias("n_plays"),
            F.count_if(F.col("count").isNull()).alias("n_unplayed"),
        )
    )
    return artists.select("artist_id", "name").join(metrics, "artist_id")


def cluster_artist_ids(records: DataFrame) -> DataFrame:
    """Cluster the artist ids in raw catalog records into connected components by shared name.

    Each id is linked only to the smallest id for each of its names, so a name shared by a million
    ids produces a million edges rather than one per pair.
    """
    artist_names = ScratchDir(records.sparkSession).save(
        records.filter(F.col("artist_id") != "")
        .select("artist_id", empty_to_null(fold(F.col("artist_name"))).alias("name"))
        .distinct()
    )
    named_artists = artist_names.filter(F.col("name").isNotNull())
    min_ids = named_artists.groupBy("name").agg(F.min("artist_id").alias("target"))
    edges = lookup_join(named_artists, min_ids, "name", "inner").withColumnRenamed(
        "artist_id", "source"
    )
    clusters = connected_components(edges).toDF("artist_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    name_counts = artist_names.groupBy("artist_id").agg(
        F.count("name").alias("n_names")
    )
    return name_counts.join(
        lookup_join(clusters, sizes, "cluster_id"), "artist_id", "left"
    ).select(
        "artist_id",
        F.coalesce("cluster_id", "artist_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        "n_names",
    )
