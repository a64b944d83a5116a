"""DuckDB reference queries for :mod:`playmart.jobs.auditing`."""

from pyspark.sql.types import StringType

from playmart.jobs.cleaning_sql import SONGS_WITH_ARTISTS
from playmart.jobs.common_sql import (
    catalog_cte,
    cleaned,
    events_cte,
    json_cte,
    log_tables_cte,
    song_join_condition,
    sanitized,
)
from playmart.schemas import LOG_SCHEMA, TREE_SCHEMAS


def _primary_key_audit_sql(table: str, key: str) -> str:
    has_null = " OR ".join(f"{name} IS NULL" for name in key.split(","))
    return f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS n_null_key,
        count(*) FILTER (NOT has_null) AS n_keys,
        count(*) FILTER (NOT has_null AND n > 1) AS n_repeated_keys, n_keys = n_rows AS is_valid
    FROM (SELECT {has_null} AS has_null, count(*) AS n FROM {table} GROUP BY {key})"""


def _foreign_key_audit_sql(table: str, foreign_key: str, target_table: str) -> str:
    from_orphans = f"FROM {table} ANTI JOIN {target_table} USING ({foreign_key})"
    return f"""
    SELECT '{table}' AS table_name, '{foreign_key}' AS column_name, '{target_table}' AS target_table,
        count(*) AS n_rows, count(*) - count({foreign_key}) AS n_null,
        (SELECT count({foreign_key}) {from_orphans}) AS n_orphan_rows,
        (SELECT count(DISTINCT {foreign_key}) {from_orphans}) AS n_orphan_values,
        (SELECT count(*) FROM {target_table} ANTI JOIN {table} USING ({foreign_key})) AS n_unused
    FROM {table}"""


def _column_profile_sql(name: str, is_text: bool) -> str:
    n_empty = "NULL"
    n_markup = "NULL"
    max_length = "NULL"
    if is_text:
        n_empty = f"count(*) FILTER ({name} = '')"
        n_markup = f"count(*) FILTER (regexp_matches({name}, '[<>&]'))"
        max_length = f"max(length({name}))"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(DISTINCT {name}) AS n_distinct, ({n_empty})::BIGINT AS n_empty,
        ({n_markup})::BIGINT AS n_markup, ({max_length})::INT AS max_length
    FROM log_events"""


def _field_types_sql(tree: str) -> str:
    declared_fields = TREE_SCHEMAS[tree].names
    return f"""
    SELECT '{tree}' AS tree, field,
        CASE coalesce(json_type(doc, '/' || field), '')
            WHEN '' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS kind,
        list_contains({declared_fields}, field) AS is_declared,
        count(*) AS n_lines, count(DISTINCT file_path) AS n_files, min(file_path) AS first_file
    FROM (
        SELECT file_path, doc, unnest(list_distinct(json_keys(doc) || {declared_fields})) AS field
        FROM {tree}_objects WHERE doc IS NOT NULL)
    GROUP BY ALL"""


PRIMARY_KEY_AUDITS = " UNION ALL ".join(
    [
        _primary_key_audit_sql("stored_plays", "start_time,user_id"),
        _primary_key_audit_sql("stored_times", "start_time"),
        _primary_key_audit_sql("stored_users", "user_id"),
        _primary_key_audit_sql("stored_songs", "song_id"),
        _primary_key_audit_sql("stored_artists", "artist_id"),
        _primary_key_audit_sql("song_records", "song_id"),
        _primary_key_audit_sql("song_records", "artist_id"),
        _primary_key_audit_sql("log_events", "ts,userid"),
    ]
)

FOREIGN_KEY_AUDITS = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("stored_plays", "song_id", "stored_songs"),
        _foreign_key_audit_sql("stored_plays", "artist_id", "stored_artists"),
        _foreign_key_audit_sql("stored_plays", "user_id", "stored_users"),
        _foreign_key_audit_sql("stored_plays", "start_time", "stored_times"),
        _foreign_key_audit_sql("stored_songs", "artist_id", "stored_artists"),
    ]
)

PLAY_ARTIST_MISMATCHES = """
SELECT song_id, p.artist_id, count(*) AS n_plays, min(start_time) AS first_play,
    max(start_time) AS last_play, s.artist_id AS song_artist_id
FROM stored_plays p JOIN stored_songs s USING (song_id)
WHERE p.artist_id IS DISTINCT FROM s.artist_id GROUP BY ALL
"""

STALE_USER_VALUES = f"""
WITH {events_cte()},
    latest AS (
        SELECT user_id, {cleaned("firstname")} AS first_name, {cleaned("lastname")} AS last_name,
            {cleaned("p.gender")} AS gender, {cleaned("p.level")} AS level
        FROM logged_plays p WHERE start_time IS NOT NULL AND user_id > 0
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, file_path, line_no) = 1)
""" + " UNION ALL ".join(
    f"""SELECT user_id, '{name}' AS column_name, u.{name} AS stored_value, l.{name} AS expected_value
    FROM stored_users u JOIN latest l USING (user_id) WHERE u.{name} IS DISTINCT FROM l.{name}"""
    for name in ("first_name", "last_name", "gender", "level")
)

LOG_PROFILE = " UNION ALL ".join(
    _column_profile_sql(field.name.lower(), field.dataType == StringType())
    for field in LOG_SCHEMA
)

FIELD_TYPES = f"WITH {json_cte('song')}, {json_cte('log')} " + " UNION ALL ".join(
    map(_field_types_sql, TREE_SCHEMAS)
)

EVENT_LOAD_OUTCOMES = f"""
WITH {events_cte()},
    fates AS (
        SELECT file_path, CASE
            WHEN page IS DISTINCT FROM 'NextSong' THEN 'not_play'
            WHEN e.start_time IS NULL OR e.user_id IS NULL THEN 'no_key'
            WHEN row_number() OVER (
                PARTITION BY page, ts, e.user_id ORDER BY file_path, line_no) > 1 THEN 'repeated'
            WHEN p.user_id IS NOT NULL THEN 'stored' ELSE 'new' END AS fate
        FROM typed_events e
        LEFT JOIN stored_plays p ON p.start_time = e.start_time AND p.user_id = e.user_id)
SELECT file_path, count(*) AS n_events, count(*) FILTER (fate = 'not_play') AS n_not_play,
    count(*) FILTER (fate = 'no_key') AS n_no_key, count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'stored') AS n_stored, count(*) FILTER (fate = 'new') AS n_new
FROM fates GROUP BY file_path
"""

REJECTED_RECORDS = f"""
WITH {catalog_cte()}, {log_tables_cte("new_songs")}
SELECT 'songs' AS table_name, file_path, line_no, 'too_long' AS reason FROM clean_songs WHERE too_long
UNION ALL SELECT 'artists', file_path, line_no, 'too_long' FROM clean_artists WHERE too_long
UNION ALL SELECT 'users', file_path, line_no, 'too_long' FROM clean_users WHERE too_long
UNION ALL SELECT 'users', file_path, line_no, 'malformed_user_id'
FROM logged_plays WHERE userid <> '' AND user_id IS NULL
UNION ALL SELECT 'songplays', file_path, line_no, 'null_key'
FROM logged_plays WHERE start_time IS NULL OR user_id IS NULL
"""

DISCARDED_ARTIST_VALUES = f"WITH {catalog_cte()} " + " UNION ALL ".join(
    f"""SELECT artist_id, '{name}' AS column_name, kept.{name}::VARCHAR AS kept_value,
        lost.{name}::VARCHAR AS lost_value, count(*) AS n_records, min(file_path) AS first_file
    FROM clean_artists lost JOIN new_artists kept USING (artist_id)
    WHERE NOT too_long AND lost.{name} IS NOT NULL AND lost.{name} IS DISTINCT FROM kept.{name}
    GROUP BY ALL""" for name in ("name", "location", "latitude", "longitude")
)

LATE_ARRIVALS = rf"""
WITH {events_cte()},
    dated AS (
        SELECT *, TRY_CAST(
            regexp_extract(split_part(file_path, '/', -1), '^\d{{4}}-\d\d-\d\d') AS DATE) AS file_date
        FROM typed_events)
SELECT file_date, (file_date - start_time::DATE)::INT AS days_late,
    count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays
FROM dated GROUP BY 1, 2
"""

MATCHES_PER_MODE = f"""
WITH {events_cte()},
    probes AS (SELECT *, {sanitized("song")} AS clean_song FROM logged_plays),
    found AS (
        SELECT start_time::DATE AS play_date,
            (SELECT min(song_id) FROM stored_songs s WHERE {song_join_condition("p", "s")}) AS bulk_id,
            (SELECT min(song_id) FROM ({SONGS_WITH_ARTISTS}) s
                WHERE {song_join_condition("p", "s")} AND s.artist = p.artist) AS strict_id,
            (SELECT min(song_id) FROM stored_songs
                WHERE title = clean_song AND duration = length AND NOT isnan(duration)) AS clean_id
        FROM probes p)
SELECT play_date, count(*) AS n_plays, count(bulk_id) AS n_bulk, count(strict_id) AS n_strict,
    count(clean_id) AS n_sanitized, count(*) FILTER (strict_id <> bulk_id) AS n_other_song
FROM found GROUP BY play_date
"""

AMBIGUOUS_SONGS = """
SELECT title, duration, count(*) AS n_songs, count(DISTINCT artist_id) AS n_artists,
    min(song_id) AS chosen_song_id,
    (SELECT count(*) FROM log_events WHERE page = 'NextSong' AND song = title AND length = duration)
        AS n_plays
FROM stored_songs WHERE title IS NOT NULL AND NOT isnan(duration)
GROUP BY title, duration HAVING count(*) > 1
"""

MISSING_SONGS = f"""
WITH {events_cte()},
    demand AS (
        SELECT artist, song, count(*) AS n_plays, count(DISTINCT user_id) AS n_users
        FROM logged_plays p ANTI JOIN stored_songs s ON {song_join_condition("p", "s")}
        WHERE song <> '' GROUP BY artist, song)
SELECT *, CASE WHEN song IN (SELECT title FROM stored_songs) THEN 'duration'
    WHEN {sanitized("song")} IN (SELECT title FROM stored_songs) THEN 'escaping'
    ELSE 'title' END AS cause
FROM demand
"""
