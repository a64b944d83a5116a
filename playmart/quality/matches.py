"""Data quality checks for failed or ambiguous matches between logged plays and the catalog.

Plays are pre-aggregated by join key before the catalog lookup, so a popular song joins as one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import sanitize
from playmart.functions.times import from_epoch_millis
from playmart.functions.values import zero_if_null, parse_user_id, sum_where
from playmart.operators.joins import lookup_join
from playmart.plans.events import filter_plays
from playmart.plans.matching import MATCH_KEY, STRICT_MATCH_KEY, build_song_index


def compare_modes(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Count daily plays matched by each lookup mode, and those where strict and bulk disagree."""
    play_date = from_epoch_millis(F.col("ts")).cast("date").alias("play_date")
    play_counts = (
        filter_plays(events)
        .groupBy(play_date, *STRICT_MATCH_KEY)
        .agg(F.count("*").alias("n"))
    )
    loose_index = build_song_index(songs).select(*MATCH_KEY, "song_id")
    strict_index = build_song_index(songs, artists).select(
        *STRICT_MATCH_KEY, F.col("song_id").alias("strict")
    )
    play_counts = lookup_join(play_counts, strict_index, STRICT_MATCH_KEY)
    play_counts = lookup_join(
        play_counts, loose_index.withColumnRenamed("song_id", "bulk"), MATCH_KEY
    )
    play_counts = play_counts.withColumn("song", sanitize(F.col("song")))
    play_counts = lookup_join(
        play_counts, loose_index.withColumnRenamed("song_id", "sanitized"), MATCH_KEY
    )
    match_counts = [
        sum_where(F.col(mode).isNotNull(), "n").alias(f"n_{mode}")
        for mode in ("bulk", "strict", "sanitized")
    ]
    return play_counts.groupBy("play_date").agg(
        F.sum("n").alias("n_plays"),
        *match_counts,
        sum_where(F.col("strict") != F.col("bulk"), "n").alias("n_other_song"),
    )


def find_ambiguous_matches(songs: DataFrame, events: DataFrame) -> DataFrame:
    """Find duplicate ``(title, duration)`` keys and count the plays that could get a wrong id."""
    duplicate_keys = (
        songs.filter(
            F.col("title").isNotNull()
            & F.col("duration").isNotNull()
            & ~F.isnan("duration")
        )
        .groupBy("title", "duration")
        .agg(
            F.count("*").alias("n_songs"),
            F.count_distinct("artist_id").alias("n_artists"),
            F.min("song_id").alias("chosen_song_id"),
        )
        .filter(F.col("n_songs") > 1)
    )
    play_counts = (
        filter_plays(events)
        .groupBy(*MATCH_KEY)
        .count()
        .toDF("title", "duration", "n_plays")
    )
    return duplicate_keys.join(play_counts, ["title", "duration"], "left").withColumn(
        "n_plays", zero_if_null("n_plays")
    )


def find_artist_mismatches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count stored plays whose ``artist_id`` differs from their song's, per song and artist."""
    play_counts = (
        plays.filter(F.col("song_id").isNotNull())
        .groupBy("song_id", "artist_id")
        .agg(
            F.count("*").alias("n_plays"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    song_artists = songs.select("song_id", F.col("artist_id").alias("song_artist_id"))
    return lookup_join(play_counts, song_artists, "song_id", "inner").filter(
        "artist_id IS DISTINCT FROM song_artist_id"
    )


def find_missing_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find played songs with no catalog match, with play and user counts and the likely ``cause``.

    The cause is ``duration`` if the title is in the catalog, ``escaping`` if the sanitized title
    is, and otherwise ``title``.
    """
    plays = filter_plays(events).filter(F.col("song") != "")
    plays = plays.select(
        *STRICT_MATCH_KEY, parse_user_id(F.col("userid")).alias("user_id")
    )
    unmatched = (
        lookup_join(
            plays, build_song_index(songs).select(*MATCH_KEY), MATCH_KEY, "left_anti"
        )
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("n_plays"), F.count_distinct("user_id").alias("n_users")
        )
        .withColumn("sanitized", sanitize(F.col("song")))
    )
    titles = songs.select("title").distinct().withColumn("is_known", F.lit(True))
    unmatched = lookup_join(unmatched, titles.toDF("song", "is_known"), "song")
    unmatched = lookup_join(
        unmatched, titles.toDF("sanitized", "is_known_sanitized"), "sanitized"
    )
    cause = F.when(F.col("is_known"), "duration").when(
        F.col("is_known_sanitized"), "escaping"
    )
    return unmatched.select(
        "artist", "song", "n_plays", "n_users", cause.otherwise("title").alias("cause")
    )
