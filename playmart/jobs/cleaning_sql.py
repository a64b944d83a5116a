"""DuckDB reference queries for :mod:`playmart.jobs.cleaning`."""

from pyspark.sql.types import StringType

from playmart.jobs.common_sql import (
    cleaned,
    events_cte,
    qualify_first_per_key,
    normalized,
    song_join_condition,
    sanitized,
    millis_to_timestamp,
    nan_to_null,
)
from playmart.schemas import LOG_SCHEMA

_TEXT_COLUMNS = [
    field.name.lower() for field in LOG_SCHEMA if field.dataType == StringType()
]
_SMALLEST_CANDIDATE = """
SELECT file_path, line_no, song_id, artist_id,
    count(song_id) OVER (PARTITION BY file_path, line_no) AS n_candidates
FROM candidates
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY song_id) = 1
"""

SANITIZED_EVENTS = f"""
SELECT * REPLACE ({", ".join(f"{sanitized('e.' + name)} AS {name}" for name in _TEXT_COLUMNS)})
FROM log_events e
"""

TYPED_EVENTS = f"""
WITH {events_cte()}
SELECT file_path, line_no, start_time AS event_time,
    {millis_to_timestamp("floor(registration)")} AS registered_at, user_id,
    CASE WHEN coalesce(userid, '') = '' THEN 'missing' WHEN user_id IS NULL THEN 'malformed'
        WHEN user_id = 0 THEN 'zero' ELSE 'valid' END AS user_id_state,
    sessionid AS session_id, iteminsession AS item_in_session, nullif(page, '') AS page,
    nullif(level, '') AS level, nullif(song, '') AS song, nullif(artist, '') AS artist,
    {nan_to_null("length")} AS length, nullif(useragent, '') AS user_agent
FROM typed_events
"""

DEDUPLICATED_EVENTS = f"""
SELECT userid, sessionid, iteminsession, file_path, line_no, ts, page, level, song,
    count(*) OVER (PARTITION BY userid, sessionid, iteminsession) AS n_rows
FROM log_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND iteminsession IS NOT NULL
{qualify_first_per_key("userid, sessionid, iteminsession")}
"""

PREPARED_CREDITS = f"""
SELECT file_path, line_no, {cleaned("r.artist_id")} AS artist_id, {cleaned("artist_name")} AS name,
    {cleaned("artist_location")} AS location
FROM song_records r WHERE r.artist_id IS NOT NULL AND artist_name IS NOT NULL
{qualify_first_per_key("r.artist_id, artist_name")}
"""

PAID_PLAYS = """
SELECT file_path, line_no, ts, userid, artist, song, length
FROM log_events WHERE page = 'NextSong' AND level = 'paid' AND status = 200
"""

SONGS_WITH_ARTISTS = """
SELECT s.*, a.name AS artist FROM stored_songs s JOIN stored_artists a USING (artist_id)
"""

BULK_MATCHES = f"""
WITH candidates AS (
    SELECT * FROM log_events p LEFT JOIN stored_songs s ON {song_join_condition("p", "s")}
    WHERE page = 'NextSong')
{_SMALLEST_CANDIDATE}
"""

STRICT_MATCHES = f"""
WITH candidates AS (
    SELECT * FROM log_events p
    LEFT JOIN ({SONGS_WITH_ARTISTS}) s ON {song_join_condition("p", "s")} AND s.artist = p.artist
    WHERE page = 'NextSong')
{_SMALLEST_CANDIDATE}
"""

TOLERANT_MATCHES = f"""
WITH p AS (SELECT *, {normalized(sanitized("song"))} AS text FROM log_events WHERE page = 'NextSong'),
    s AS (SELECT *, nullif({normalized("title")}, '') AS text FROM stored_songs WHERE isfinite(duration))
SELECT file_path, line_no, song_id, artist_id, abs(duration - length) AS gap_seconds
FROM p LEFT JOIN s ON s.text = p.text AND abs(duration - length) <= 2
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY gap_seconds, song_id) = 1
"""
