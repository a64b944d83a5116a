"""Song and artist rankings by play count. Plays are aggregated by id before names are joined."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import time_literal, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k, top_k_per_group
from playmart.scratch import ScratchDir
from playmart.warehouse.specs import ARTISTS, SONGPLAYS, SONGS, TIME
from playmart.warehouse.store import Warehouse


def count_plays(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Count plays per artist ``name`` and song ``title``, grouping unmatched plays under nulls."""
    counts_by_id = plays.groupBy("song_id", "artist_id").agg(F.count("*").alias("n"))
    enriched = lookup_join(counts_by_id, songs.select("song_id", "title"), "song_id")
    enriched = lookup_join(enriched, artists.select("artist_id", "name"), "artist_id")
    return enriched.groupBy("name", "title").agg(F.sum("n").alias("n_played"))


def most_played(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    k: int = 10,
    matched_only: bool = False,
) -> DataFrame:
    """Return the top ``k`` songs. Unmatched plays rank as one row unless ``matched_only``."""
    if matched_only:
        plays = plays.filter(F.col("song_id").isNotNull())
    return top_k(count_plays(plays, songs, artists), "n_played", ["name", "title"], k)


def top_songs(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    times: DataFrame,
    year: int,
    k: int = 10,
    matched_only: bool = False,
) -> DataFrame:
    """Return :func:`most_played` for the plays in ``year``, according to the time dimension.

    That dimension is as large as the fact table, so the year's timestamp bounds are collected
    first and pushed down to the plays scan. Plays from other years never enter the join.
    """
    timestamps = times.filter(F.col("year") == year).select("start_time")
    bounds = timestamps.agg(F.min("start_time"), F.max("start_time")).first()
    in_range = (
        F.lit(False)
        if None in tuple(bounds)
        else F.col("start_time").between(*map(time_literal, bounds))
    )
    plays = plays.filter(in_range).select("start_time", "song_id", "artist_id")
    plays_in_year = lookup_join(plays, timestamps, "start_time", "left_semi")
    return most_played(plays_in_year, songs, artists, k, matched_only)


def top_songs_of_warehouse(
    warehouse: Warehouse, year: int, k: int = 10, matched_only: bool = False
) -> DataFrame:
    """Compute :func:`top_songs` with one partition-pruned scan each of the plays and time tables.

    Loads derive a time row's year from its timestamp, so the bounds need not be queried first.
    """
    bounds = datetime(year, 1, 1), datetime.max.replace(year=year)
    plays = warehouse.read_between(SONGPLAYS, *bounds).select(
        "start_time", "song_id", "artist_id"
    )
    timestamps = (
        warehouse.read_between(TIME, *bounds)
        .filter(F.col("year") == year)
        .select("start_time")
    )
    plays_in_year = lookup_join(plays, timestamps, "start_time", "left_semi")
    return most_played(
        plays_in_year, warehouse.read(SONGS), warehouse.read(ARTISTS), k, matched_only
    )


def weekly_chart(plays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` songs with their prior week's rank, even if it exceeds ``k``.

    To avoid ranking whole weeks, the previous rank is computed only for those ``k`` songs, as one
    plus the number of songs that ranked higher.
    """
    weekly_counts = ScratchDir(plays.sparkSession).save(
        plays.filter(F.col("song_id").isNotNull())
        .groupBy(week_start(F.col("start_time")).alias("week_start"), "song_id")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct("user_id").alias("n_listeners"),
        )
    )
    join_keys = ["week_start", "song_id"]
    chart = top_k_per_group(weekly_counts, ["week_start"], "n_plays", ["song_id"], k)
    previous_week = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        "song_id",
        F.struct(F.negative("n_plays"), "song_id").alias("standing"),
    )
    chart_sort_keys = previous_week.join(
        chart.select(*join_keys), join_keys, "left_semi"
    )
    all_sort_keys = previous_week.select("week_start", F.col("standing").alias("rival"))
    previous_ranks = (
        lookup_join(all_sort_keys, chart_sort_keys, "week_start", "inner")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    chart = chart.join(previous_ranks, join_keys, "left").join(
        songs.select("song_id", "title"), "song_id", "left"
    )
    return chart.select(
        "week_start",
        "rank",
        "song_id",
        "title",
        "n_plays",
        "n_listeners",
        "previous_rank",
    )


def top_artists_by_location(
    plays: DataFrame, artists: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` artists per listener location, with their share of its matched plays."""
    counts = (
        plays.filter("location IS NOT NULL AND artist_id IS NOT NULL")
        .groupBy("location", "artist_id")
        .agg(F.count("*").alias("n_plays"))
    )
    totals = counts.groupBy("location").agg(F.sum("n_plays").alias("total"))
    top_artists = top_k_per_group(
        counts, ["location"], "n_plays", ["artist_id"], k
    ).join(totals, "location")
    share = (F.col("n_plays") / F.col("total")).alias("share")
    enriched = lookup_join(
        top_artists, artists.select("artist_id", "name"), "artist_id"
    )
    return enriched.select("location", "rank", "artist_id", "name", "n_plays", share)
