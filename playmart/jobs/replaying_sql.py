"""DuckDB batch reference queries for the final results of :mod:`playmart.jobs.replaying`."""

from playmart.jobs.common_sql import (
    catalog_cte,
    events_cte,
    json_cte,
    log_tables_cte,
    merge_new_rows_sql,
    song_join_condition,
)

ADDED_PLAYS = f"""
WITH {json_cte("log")}, {log_tables_cte("stored_songs", "log_parsed")}
SELECT p.*, u.level AS user_level, t.weekday
FROM (SELECT * FROM new_plays ANTI JOIN stored_plays USING (start_time, user_id)) p
LEFT JOIN {merge_new_rows_sql("stored_users", "new_users", "user_id")} u ON u.user_id = p.user_id
LEFT JOIN {merge_new_rows_sql("stored_times", "new_times", "start_time")} t ON t.start_time = p.start_time
"""

ADDED_SONGS = f"""
WITH {json_cte("song")}, {catalog_cte("song_parsed")}
SELECT s.*, a.name AS artist_name, coalesce(a.is_new, false) AS artist_is_new
FROM (SELECT * FROM new_songs ANTI JOIN stored_songs USING (song_id)) s
LEFT JOIN {merge_new_rows_sql("stored_artists", "new_artists", "artist_id")} a ON a.artist_id = s.artist_id
"""

FINAL_MATCHES = f"""
SELECT file_path, line_no,
    (SELECT min(song_id) FROM song_records s WHERE song_id <> '' AND {song_join_condition("p", "s")}) AS song_id
FROM log_events p WHERE page = 'NextSong'
"""

CURRENT_LEVELS = f"""
WITH {events_cte()}
SELECT user_id, first(level ORDER BY ts DESC, file_path, line_no) AS level, max(start_time) AS as_of,
    min(start_time) AS first_seen, bool_or(e.level = 'paid') AS ever_paid
FROM typed_events e WHERE start_time IS NOT NULL AND user_id > 0 AND e.level IN ('free', 'paid')
GROUP BY user_id
"""

HOURLY_PLAYS = f"""
WITH {events_cte()}
SELECT date_trunc('hour', start_time) AS hour_start, count(DISTINCT (ts, user_id)) AS n_plays,
    count(DISTINCT user_id) AS n_users
FROM logged_plays WHERE start_time IS NOT NULL AND user_id IS NOT NULL GROUP BY hour_start
"""

LISTENING_SESSIONS = f"""
WITH {events_cte()},
    pauses AS (
        SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts), 0) AS pause
        FROM (
            SELECT DISTINCT user_id, ts, start_time FROM logged_plays
            WHERE start_time IS NOT NULL AND user_id > 0))
SELECT user_id, min(start_time) AS started_at, max(start_time) AS ended_at, count(*) AS n_plays
FROM (
    SELECT *, sum((pause > 1800000)::INT) OVER (PARTITION BY user_id ORDER BY ts) AS stretch
    FROM pauses)
GROUP BY user_id, stretch
"""

TRENDING_ARTISTS = """
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id)::INT AS rank,
    artist_id, name, count(*) AS n_plays
FROM (
    SELECT start_time::DATE - unnest(range(7))::INT AS window_start, artist_id
    FROM stored_plays WHERE artist_id IS NOT NULL)
LEFT JOIN stored_artists USING (artist_id)
GROUP BY window_start, artist_id, name
QUALIFY rank <= 5
"""
