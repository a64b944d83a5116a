"""Match logged plays to catalog songs.

The log has no ids, only ``song``, ``length`` and ``artist``. The catalog is first deduplicated to
one row per join key, so a lookup never drops or duplicates plays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import fold, sanitize
from playmart.functions.values import is_finite, zero_if_null
from playmart.operators.joins import lookup_join
from playmart.operators.keys import keep_first

MATCH_KEY = ["song", "length"]
STRICT_MATCH_KEY = [*MATCH_KEY, "artist"]


def songs_with_artists(
    songs: DataFrame, artists: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join songs to artists, adding the artist name as ``artist``."""
    return lookup_join(
        songs,
        artists.select("artist_id", F.col("name").alias("artist")),
        "artist_id",
        how,
    )


def build_song_index(songs: DataFrame, artists: DataFrame | None = None) -> DataFrame:
    """Return one row per ``(song, length)`` with the smallest ``song_id``, its artist and ``n_candidates``.

    If ``artists`` is given, the artist name is part of the key. Null and NaN keys are excluded, so
    they never match.
    """
    join_key = MATCH_KEY if artists is None else STRICT_MATCH_KEY
    if artists is not None:
        songs = songs_with_artists(songs, artists)
    candidates = songs.withColumnsRenamed({"title": "song", "duration": "length"})
    candidates = candidates.select(*join_key, "song_id", "artist_id")
    return keep_first(candidates, join_key, ["song_id"], n_candidates=F.count("*"))


def match_exact(
    plays: DataFrame, songs: DataFrame, artists: DataFrame | None = None
) -> DataFrame:
    """Add ``song_id``, ``artist_id`` and ``n_candidates`` by exact match on title and duration.

    If ``artists`` is given, the artist name must also match.
    """
    join_key = MATCH_KEY if artists is None else STRICT_MATCH_KEY
    matched = lookup_join(plays, build_song_index(songs, artists), join_key)
    return matched.withColumn("n_candidates", zero_if_null("n_candidates"))


def match_fuzzy(plays: DataFrame, songs: DataFrame, max_gap: float = 2.0) -> DataFrame:
    """Add ``song_id``, ``artist_id`` and ``gap_seconds``, ignoring title escaping, case and spacing.

    Select the song with the nearest duration within ``max_gap`` seconds, breaking ties by the
    smallest id. Each distinct ``(song, length)`` is resolved once.
    """
    lookup_keys = plays.select(*MATCH_KEY).filter(is_finite(F.col("length"))).distinct()
    lookup_keys = lookup_keys.withColumn("text", fold(sanitize(F.col("song")))).filter(
        F.col("text") != ""
    )
    candidates = songs.filter(is_finite(F.col("duration"))).select(
        fold(F.col("title")).alias("text"),
        F.col("duration").alias("length"),
        "song_id",
        "artist_id",
    )
    candidates = keep_first(candidates, ["text", "length"], ["song_id"])

    def score_candidate(candidate: Column) -> Column:
        gap = F.abs(candidate["length"] - F.col("length"))
        return F.when(
            gap <= max_gap,
            F.struct(
                gap.alias("gap_seconds"), candidate["song_id"], candidate["artist_id"]
            ),
        )

    neighbors = find_nearest_by_length(lookup_keys, candidates, ["text"], max_gap)
    best_match = F.least(
        score_candidate(F.col("below")), score_candidate(F.col("above"))
    ).alias("best")
    matches = neighbors.select(*MATCH_KEY, best_match).filter(F.col("best").isNotNull())
    match_columns = ["best.song_id", "best.artist_id", "best.gap_seconds"]
    return lookup_join(plays, matches.select(*MATCH_KEY, *match_columns), MATCH_KEY)


def find_nearest_by_length(
    lookup_keys: DataFrame, candidates: DataFrame, on: list[str], tolerance: float
) -> DataFrame:
    """Add the nearest candidates ``below`` and ``above`` each lookup row's ``length``, as structs.

    Candidates must match on the ``on`` columns and be unique by ``on`` and ``length``. An equal
    length counts as ``below``; candidates beyond ``tolerance`` may be missed. Both sides are unioned
    and sorted within narrow length buckets, so the cost stays linear under skew, even if a third of
    all songs share a title. A join would pair each of those songs with every matching lookup row.
    """
    margin = tolerance * 1.5

    def length_bucket(offset: float) -> Column:
        return F.floor((F.col("length") + offset) / max(tolerance * 4, 1.0))

    buckets = F.explode(
        F.array_distinct(F.array(length_bucket(-margin), length_bucket(margin)))
    )
    candidates = candidates.select(
        *on, "length", F.struct("*").alias("_entry"), buckets.alias("_band")
    )
    combined = lookup_keys.withColumn("_band", length_bucket(0.0)).unionByName(
        candidates, allowMissingColumns=True
    )
    is_lookup_row = F.col("_entry").isNull()
    running_window = Window.partitionBy(*on, "_band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_candidate = F.last("_entry", ignorenulls=True)
    below = last_candidate.over(running_window.orderBy("length", is_lookup_row))
    above = last_candidate.over(
        running_window.orderBy(F.desc("length"), is_lookup_row.desc())
    )
    neighbors = combined.withColumns({"below": below, "above": above})
    return neighbors.filter(is_lookup_row).drop("_entry", "_band")
