"""Reports on listening sessions, each identified by ``(user_id, session_id)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import seconds_between, time_bucket
from playmart.functions.values import is_finite, zero_if_null
from playmart.operators.cooccurrence import find_cooccurring_pairs
from playmart.operators.graphs import pagerank
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import rank_all
from playmart.operators.sequences import with_next
from playmart.plans.events import is_play, filter_registered_users
from playmart.scratch import ScratchDir

SESSION = ["user_id", "session_id"]


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, plays, entry and exit pages, and missing events."""
    session_events = filter_registered_users(events).filter(
        F.col("sessionid").isNotNull()
    )
    session_events = session_events.select(
        "user_id",
        F.col("sessionid").alias("session_id"),
        "start_time",
        F.col("iteminsession").cast("bigint").alias("item"),
        "page",
    ).distinct()
    sort_key = F.struct(
        "start_time", F.isnull("item"), "item", F.isnull("page"), "page"
    )
    return session_events.groupBy(*SESSION).agg(
        F.min("start_time").alias("started_at"),
        F.max("start_time").alias("ended_at"),
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
        F.min(sort_key)["page"].alias("entry_page"),
        F.max(sort_key)["page"].alias("exit_page"),
        zero_if_null(
            F.max("item") - F.min("item") + 1 - F.count_distinct("item")
        ).alias("n_missing"),
    )


def song_transitions(plays: DataFrame) -> DataFrame:
    """Return ``(song_id, next_song_id, seconds)`` for each matched play followed by another play.

    ``next_song_id`` is null if the next play is unmatched; ``seconds`` is the time between starts.
    """
    plays = plays.filter(F.col("session_id").isNotNull()).select(
        *SESSION, "start_time", "song_id"
    )
    hour = time_bucket(F.col("start_time"), 3600)
    plays_with_next = with_next(
        plays, SESSION, "start_time", hour, ["start_time", "song_id"]
    )
    return plays_with_next.filter("song_id IS NOT NULL AND next IS NOT NULL").select(
        "song_id",
        F.col("next.song_id").alias("next_song_id"),
        seconds_between(F.col("start_time"), F.col("next.start_time")).alias("seconds"),
    )


def transition_counts(plays: DataFrame) -> DataFrame:
    """Count direct transitions for each ordered pair of songs."""
    matched = song_transitions(plays).filter(F.col("next_song_id").isNotNull())
    return matched.groupBy("song_id", "next_song_id").agg(
        F.count("*").alias("n_transitions")
    )


def skip_rates(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the session's next play starts before its midpoint."""
    songs = songs.filter(is_finite(F.col("duration")) & (F.col("duration") > 0))
    transitions = song_transitions(plays).select("song_id", "seconds")
    counts = (
        lookup_join(
            transitions, songs.select("song_id", "duration"), "song_id", "inner"
        )
        .groupBy("song_id")
        .agg(
            F.count("*").alias("n_judged"),
            F.count_if(F.col("seconds") < F.col("duration") / 2).alias("n_skipped"),
        )
    )
    skip_rate = (F.col("n_skipped") / F.col("n_judged")).alias("skip_rate")
    enriched = counts.join(songs.select("song_id", "title"), "song_id")
    return enriched.select("song_id", "title", "n_judged", "n_skipped", skip_rate)


def transition_probabilities(plays: DataFrame) -> DataFrame:
    """Rank each song's successors by descending transition probability."""
    counts = ScratchDir(plays.sparkSession).save(transition_counts(plays))
    totals = counts.groupBy("song_id").agg(F.sum("n_transitions").alias("total"))
    ranked = rank_all(counts, ["song_id"], "n_transitions", ["next_song_id"])
    probability = (F.col("n_transitions") / F.col("total")).alias("probability")
    return lookup_join(ranked, totals, "song_id").select(
        *counts.columns, probability, "rank"
    )


def similar_songs(plays: DataFrame) -> DataFrame:
    """Compute cosine similarity for song pairs that co-occur in at least two sessions."""
    matched_plays = plays.filter("session_id IS NOT NULL AND song_id IS NOT NULL")
    pairs = find_cooccurring_pairs(matched_plays, SESSION, "song_id")
    similarity = F.col("n_shared") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    song_pairs = pairs.withColumnsRenamed({"item_a": "song_a", "item_b": "song_b"})
    return song_pairs.withColumn("similarity", similarity)


def song_pagerank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute weighted PageRank over the song transition graph, excluding self-loops."""
    edges = transition_counts(plays).filter("song_id != next_song_id")
    scores = pagerank(edges.toDF("source", "target", "weight"), iterations)
    return scores.toDF("song_id", "score", "n_in", "n_out")
