"""DuckDB reference queries for :mod:`playmart.jobs.exchange`."""

from playmart.jobs.common_sql import (
    STAGED_CTE,
    catalog_cte,
    cleaned,
    qualify_first_per_key,
    json_cte,
    log_tables_cte,
    merge_new_rows_sql,
)
from playmart.schemas import TREE_SCHEMAS

RECORDS_PER_FILE = " UNION ALL ".join(
    rf"""SELECT '{tree}' AS tree, file_path,
        count(*) FILTER (regexp_matches(body, '[^ \t\n\v\f\r]')) AS n_records,
        count(*) OVER () AS n_files
    FROM {tree}_lines WHERE ends_with(file_path, '.json') GROUP BY file_path"""
    for tree in TREE_SCHEMAS
)

PARSED_SONGS = f"WITH {json_cte('song')} SELECT * EXCLUDE (line_no) FROM song_parsed"
PARSED_EVENTS = f"WITH {json_cte('log')} SELECT * EXCLUDE (line_no) FROM log_parsed"

BAD_LINES = f"WITH {json_cte('song')}, {json_cte('log')} " + " UNION ALL ".join(
    f"""SELECT '{tree}' AS tree, file_path, line_no,
        CASE WHEN doc IS NULL THEN 'not_object' ELSE 'wrong_type' END AS reason, bad_field, body
    FROM {tree}_checked WHERE doc IS NULL OR bad_field IS NOT NULL"""
    for tree in TREE_SCHEMAS
)

PAGE_REQUESTS = f"""
WITH {json_cte("log")}
SELECT sessionid AS session_id, iteminsession AS item_in_session, {cleaned("e.page")} AS page, ts,
    {cleaned("useragent")} AS user_agent
FROM log_parsed e WHERE sessionid IS NOT NULL AND iteminsession IS NOT NULL
{qualify_first_per_key("file_path, sessionid, iteminsession")}
"""

# Candidate rows per catalog file for a keyed copy. Whether a file is accepted depends on earlier files.
SONG_ROWS_PER_FILE = f"""
WITH {json_cte("song")}
SELECT file_path, line_no, {cleaned("song_id")} AS clean_id, clean_id IS NULL OR coalesce(
    length(clean_id) > 64 OR length({cleaned("artist_id")}) > 64 OR length({cleaned("title")}) > 256, false
) AS is_invalid
FROM song_parsed WHERE song_id IS NOT NULL {qualify_first_per_key("file_path, song_id")}
"""

REQUEST_COUNTS = f"""
WITH {json_cte("log")}
SELECT file_path, page, status, count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_parsed GROUP BY ALL
"""

EXPORTED_PLAYS = """
SELECT start_time, user_id, nullif(level, '') AS level, nullif(song_id, '') AS song_id,
    nullif(artist_id, '') AS artist_id, session_id, nullif(location, '') AS location,
    nullif(user_agent, '') AS user_agent
FROM stored_plays
"""

STAGED_PLAYS = f"WITH {STAGED_CTE} SELECT * EXCLUDE (line_no) FROM staged_rows"

PUBLISHED_PLAYS = """
SELECT p.*, s.title, a.name AS artist_name, u.level AS user_level, t.year
FROM stored_plays p
LEFT JOIN stored_songs s ON s.song_id = p.song_id
LEFT JOIN stored_artists a ON a.artist_id = p.artist_id
LEFT JOIN stored_users u ON u.user_id = p.user_id
LEFT JOIN stored_times t ON t.start_time = p.start_time
"""

PLAYS_AFTER_RELATIONAL_LOAD = f"""
WITH {catalog_cte()},
    all_songs AS {merge_new_rows_sql("stored_songs", "new_songs", "song_id")},
    {log_tables_cte("all_songs")}
SELECT p.*, s.title, a.name AS artist_name, u.level AS user_level, t.weekday
FROM {merge_new_rows_sql("stored_plays", "new_plays", "start_time, user_id")} p
LEFT JOIN all_songs s ON s.song_id = p.song_id
LEFT JOIN {merge_new_rows_sql("stored_artists", "new_artists", "artist_id")} a ON a.artist_id = p.artist_id
LEFT JOIN {merge_new_rows_sql("stored_users", "new_users", "user_id")} u ON u.user_id = p.user_id
LEFT JOIN {merge_new_rows_sql("stored_times", "new_times", "start_time")} t ON t.start_time = p.start_time
"""

MONTHLY_PLAYS = """
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*) AS n_plays,
    count(song_id) AS n_matched, count(DISTINCT user_id) AS n_users,
    min(start_time) AS first_play, max(start_time) AS last_play
FROM stored_plays GROUP BY ALL
"""
