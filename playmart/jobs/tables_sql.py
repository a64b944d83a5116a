"""DuckDB SQL equivalents of the jobs in :mod:`playmart.jobs.tables`."""

from playmart.jobs.common_sql import (
    PLAY_COLUMNS,
    STAGED_CTE,
    time_dimension_sql,
    catalog_cte,
    cleaned,
    qualify_first_per_key,
    log_tables_cte,
    merge_new_rows_sql,
)

PLAYS_WITH_STAGED_ROWS = f"""
WITH {STAGED_CTE},
    incoming AS (
        SELECT {PLAY_COLUMNS} FROM staged_rows WHERE start_time IS NOT NULL AND user_id IS NOT NULL
        {qualify_first_per_key("start_time, user_id")})
SELECT * FROM {merge_new_rows_sql("stored_plays", "incoming", "start_time, user_id")}
"""

SONGS_WITH_ALL_RECORDS = """
SELECT * FROM stored_songs
UNION ALL SELECT song_id, title, artist_id, year, duration FROM song_records
"""

SONG_VIOLATIONS = f"""
WITH batch AS (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS copy_no
    FROM (
        SELECT file_path, line_no, {cleaned("r.song_id")} AS song_id, {cleaned("r.title")} AS title,
            {cleaned("r.artist_id")} AS artist_id
        FROM song_records r))
SELECT file_path, line_no, 'song_id' AS column_name, 'null_key' AS rule, NULL::INT AS value_length
FROM batch WHERE song_id IS NULL
UNION ALL SELECT file_path, line_no, 'song_id', 'stored_key', length(song_id)::INT
FROM batch WHERE song_id IN (SELECT song_id FROM stored_songs)
UNION ALL SELECT file_path, line_no, 'song_id', 'repeated_key', length(song_id)::INT
FROM batch WHERE song_id IS NOT NULL AND copy_no > 1
UNION ALL SELECT file_path, line_no, 'song_id', 'too_long', length(song_id)::INT
FROM batch WHERE length(song_id) > 64
UNION ALL SELECT file_path, line_no, 'artist_id', 'too_long', length(artist_id)::INT
FROM batch WHERE length(artist_id) > 64
UNION ALL SELECT file_path, line_no, 'title', 'too_long', length(title)::INT
FROM batch WHERE length(title) > 256
"""

ARTIST_RELOAD_STEPS = f"""
WITH {catalog_cte()},
    contents AS (
        SELECT 'old' AS content, count(*) AS n_rows, count(location) AS n_located FROM stored_artists
        UNION ALL SELECT 'new', count(*), count(location) FROM new_artists
        UNION ALL SELECT 'none', 0, 0)
SELECT step_no, step, table_name, n_rows, n_located,
    'artist_id,name,location,latitude,longitude' AS column_names
FROM (VALUES
    (1, 'start', 'artists', 'old'),
    (2, 'clone', 'artists_new', 'none'),
    (3, 'fill', 'artists_new', 'new'),
    (4, 'truncate', 'artists', 'none'),
    (5, 'reload', 'artists', 'new')) steps(step_no, step, table_name, content)
JOIN contents USING (content)
"""

REPAIRED_PLAYS = f"""
WITH {catalog_cte()}, {log_tables_cte("new_songs")}
SELECT p.start_time, p.user_id, p.level, coalesce(n.song_id, p.song_id) AS song_id,
    CASE WHEN n.song_id IS NULL THEN p.artist_id ELSE n.artist_id END AS artist_id,
    p.session_id, p.location, p.user_agent, n.song_id IS NOT NULL AS repaired
FROM stored_plays p
LEFT JOIN new_plays n ON n.start_time = p.start_time
    AND n.user_id = CASE WHEN p.song_id IS NULL THEN p.user_id END
"""

UNCHANGED_PLAYS = "SELECT * FROM stored_plays"

BACKFILLED_TIMES = f"""
WITH play_times AS ({time_dimension_sql("stored_plays")})
SELECT * FROM {merge_new_rows_sql("stored_times", "play_times", "start_time")}
"""
