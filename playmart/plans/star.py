"""Build the five star schema tables from raw catalog records and log events.

Each ``*_candidates`` function returns all cleaned records eligible for a table, with their lineage
columns. Deduplication keeps the entire first record per key, in source order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import is_filled, sanitize
from playmart.functions.times import calendar_fields, from_epoch_millis
from playmart.functions.values import any_null, parse_user_id
from playmart.operators.keys import drop_null_keys, keep_first
from playmart.operators.rows import clean_values, with_columns_evaluated_once
from playmart.plans.events import filter_keyed_events, filter_plays, with_event_keys
from playmart.plans.matching import MATCH_KEY, STRICT_MATCH_KEY, match_exact
from playmart.schemas import LINEAGE_COLUMNS
from playmart.warehouse.constraints import is_too_long
from playmart.warehouse.specs import ARTISTS, SONGPLAYS, SONGS, USERS, TableSpec

# Mappings from source field names to target column names, where they differ.
ARTIST_FIELDS = {
    f"artist_{name}": name for name in ARTISTS.names if name not in ARTISTS.key
}
USER_FIELDS = {"firstname": "first_name", "lastname": "last_name"}
PLAY_FIELDS = {"sessionid": "session_id", "useragent": "user_agent"}

# Play columns looked up from the catalog, which need no further cleaning.
LOOKUP_COLUMNS = ("song_id", "artist_id")


@dataclass(frozen=True)
class LoadMode:
    """Options that control cleaning, matching and updates during a load.

    Catalog text is stored sanitized but log text is compared raw, so by default a title
    like ``R&B`` never matches; ``sanitize_probe`` also sanitizes the log's join keys.
    """

    keep_empty_text: bool = False
    match_artist: bool = False
    update_levels: bool = False
    sanitize_probe: bool = False


BULK = LoadMode()
ROW = LoadMode(keep_empty_text=True, match_artist=True, update_levels=True)
MODES = {"bulk": BULK, "row": ROW}


class Candidates(NamedTuple):
    """Records accepted for a table, and rejected records in the schema of the rejects table."""

    accepted: DataFrame
    rejected: DataFrame


def song_candidates(records: DataFrame, mode: LoadMode = BULK) -> Candidates:
    return _get_catalog_candidates(records, SONGS, mode)


def artist_candidates(records: DataFrame, mode: LoadMode = BULK) -> Candidates:
    return _get_catalog_candidates(
        records.withColumnsRenamed(ARTIST_FIELDS), ARTISTS, mode
    )


def get_user_candidates(events: DataFrame, mode: LoadMode = BULK) -> Candidates:
    """Extract registered user records from plays, skipping logged-out plays and user 0."""
    user_id = F.col("user_id")
    plays = with_columns_evaluated_once(
        filter_plays(events), {"user_id": parse_user_id(F.col("userid"))}
    )
    profiles = plays.withColumnsRenamed(USER_FIELDS).select(
        *LINEAGE_COLUMNS, "userid", *USERS.names
    )
    profiles = profiles.filter(is_filled(F.col("userid")) & ~user_id.eqNullSafe(0))
    profiles = clean_values(
        profiles, [*LINEAGE_COLUMNS, "userid"], mode.keep_empty_text
    )
    reason = F.when(user_id.isNull(), "malformed_user_id").when(
        is_too_long(USERS), "too_long"
    )
    accepted, rejected = _split_rejects(profiles, USERS, reason)
    return Candidates(accepted.drop("userid"), rejected)


def get_play_candidates(events: DataFrame, mode: LoadMode = BULK) -> Candidates:
    """Extract raw plays, rejecting null keys; :func:`finish_plays` converts them to fact rows."""
    plays = with_event_keys(filter_plays(events)).withColumnsRenamed(PLAY_FIELDS)
    event_columns = [name for name in SONGPLAYS.names if name not in LOOKUP_COLUMNS]
    plays = plays.select(
        *LINEAGE_COLUMNS, "ts", "userid", *event_columns, *STRICT_MATCH_KEY
    )
    accepted, rejected = _split_rejects(
        plays, SONGPLAYS, F.when(any_null(SONGPLAYS.key), "null_key")
    )
    unused_columns = (
        ["ts", "userid"] if mode.match_artist else ["ts", "userid", "artist"]
    )
    return Candidates(accepted.drop(*unused_columns), rejected)


def get_play_times(events: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return ``start_time`` and the ``carried`` columns for every timestamped play, regardless of user."""
    plays = with_columns_evaluated_once(
        filter_plays(events), {"start_time": from_epoch_millis(F.col("ts"))}
    )
    return drop_null_keys(plays.select("start_time", *carried), "start_time")


def with_calendar(times: DataFrame) -> DataFrame:
    return times.withColumns(calendar_fields(F.col("start_time")))


def finish_plays(
    plays: DataFrame,
    songs: DataFrame,
    artists: DataFrame | None = None,
    mode: LoadMode = BULK,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Look up catalog ids for accepted plays and clean their text; ``carried`` columns pass through."""
    if mode.match_artist and artists is None:
        raise ValueError(
            "This load mode matches on the artist's name and needs the artists."
        )
    if mode.sanitize_probe:
        text_keys = ["song", "artist"] if mode.match_artist else ["song"]
        plays = plays.withColumns({name: sanitize(F.col(name)) for name in text_keys})
    plays = plays.drop(*(name for name in LINEAGE_COLUMNS if name not in carried))
    matched = match_exact(plays, songs, artists if mode.match_artist else None)
    return clean_values(
        matched.select(*SONGPLAYS.names, *carried),
        [*LOOKUP_COLUMNS, *carried],
        mode.keep_empty_text,
    )


def dim_songs(records: DataFrame, mode: LoadMode = BULK) -> DataFrame:
    return _deduplicate_candidates(song_candidates(records, mode), SONGS)


def dim_artists(records: DataFrame, mode: LoadMode = BULK) -> DataFrame:
    return _deduplicate_candidates(artist_candidates(records, mode), ARTISTS)


def dim_time(events: DataFrame) -> DataFrame:
    return with_calendar(get_play_times(events).distinct())


def dim_users(events: DataFrame, mode: LoadMode = BULK) -> DataFrame:
    """Return the first record of each registered user with a play; ``mode`` may update the level."""
    candidates = get_user_candidates(events, mode)
    if mode.update_levels:
        return with_last_level(candidates.accepted)
    return _deduplicate_candidates(candidates, USERS)


def with_last_level(users: DataFrame) -> DataFrame:
    """Deduplicate user candidates as if files were upserted in order, each overwriting the level.

    The final level comes from the user's first play in their last file, so a single aggregation
    replaces the sequence of upserts.
    """
    last_level = F.max(F.struct("file_path", F.negative("line_no"), "level"))["level"]
    deduplicated = keep_first(users, USERS.key, LINEAGE_COLUMNS, last_level=last_level)
    return deduplicated.withColumn("level", F.col("last_level")).select(*USERS.names)


def fact_songplays(
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame | None = None,
    mode: LoadMode = BULK,
) -> DataFrame:
    """Return one play per timestamp and user, with null ids where the catalog has no match."""
    plays = keep_first(
        get_play_candidates(events, mode).accepted, SONGPLAYS.key, LINEAGE_COLUMNS
    )
    return finish_plays(plays, songs, artists, mode)


def get_play_ids(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the key and catalog ids of :func:`fact_songplays` without shuffling its wide text columns."""
    plays = filter_keyed_events(filter_plays(events)).select(
        *SONGPLAYS.key, *LINEAGE_COLUMNS, *MATCH_KEY
    )
    deduplicated = keep_first(plays, SONGPLAYS.key, LINEAGE_COLUMNS).drop(
        *LINEAGE_COLUMNS
    )
    return match_exact(deduplicated, songs).select(*SONGPLAYS.key, *LOOKUP_COLUMNS)


def _get_catalog_candidates(
    records: DataFrame, spec: TableSpec, mode: LoadMode
) -> Candidates:
    cleaned = clean_values(
        records.select(*LINEAGE_COLUMNS, *spec.names),
        LINEAGE_COLUMNS,
        mode.keep_empty_text,
    )
    return _split_rejects(
        drop_null_keys(cleaned, spec.key), spec, F.when(is_too_long(spec), "too_long")
    )


def _split_rejects(df: DataFrame, spec: TableSpec, reason: Column) -> Candidates:
    data_columns = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    rejected = df.filter(reason.isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        *LINEAGE_COLUMNS,
        reason.alias("reason"),
        F.to_json(F.struct(*data_columns)).alias("record"),
    )
    return Candidates(df.filter(reason.isNull()), rejected)


def _deduplicate_candidates(candidates: Candidates, spec: TableSpec) -> DataFrame:
    return keep_first(candidates.accepted, spec.key, LINEAGE_COLUMNS).select(
        *spec.names
    )
