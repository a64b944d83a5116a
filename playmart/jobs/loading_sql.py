"""DuckDB reference queries for :mod:`playmart.jobs.loading`."""

from playmart.jobs.common_sql import (
    catalog_cte,
    qualify_first_per_key,
    json_cte,
    log_tables_cte,
    merge_new_rows_sql,
)
from playmart.warehouse.specs import STAR_TABLES

_STAR_SCHEMA_CTE = f"{catalog_cte()}, {log_tables_cte('new_songs')}"
_NEW_TABLES = {
    "songplays": "new_plays",
    "users": "new_users",
    "songs": "new_songs",
    "artists": "new_artists",
    "time": "new_times",
}
_LAST_LEVELS_CTE = """last_levels AS (
    SELECT user_id, level FROM clean_users WHERE NOT too_long
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line_no) = 1)"""

SONGS_DIMENSION = f"WITH {catalog_cte()} SELECT * FROM new_songs"
ARTISTS_DIMENSION = f"WITH {catalog_cte()} SELECT * FROM new_artists"
TIME_DIMENSION = f"WITH {_STAR_SCHEMA_CTE} SELECT * FROM new_times"
USERS_DIMENSION = f"WITH {_STAR_SCHEMA_CTE} SELECT * FROM new_users"
PLAY_FACTS = f"WITH {_STAR_SCHEMA_CTE} SELECT * FROM new_plays"

PLAYS_AFTER_BULK_LOAD = f"""
WITH {json_cte("song")}, {json_cte("log")},
    {catalog_cte("song_parsed")}, {log_tables_cte("new_songs", "log_parsed")}
SELECT p.*, s.title, a.name AS artist_name, u.level AS user_level, t.week, t.weekday
FROM new_plays p
LEFT JOIN new_songs s ON s.song_id = p.song_id
LEFT JOIN new_artists a ON a.artist_id = p.artist_id
LEFT JOIN new_users u ON u.user_id = p.user_id
LEFT JOIN new_times t ON t.start_time = p.start_time
"""

PLAYS_AFTER_ROW_LOAD = f"""
WITH {catalog_cte(keep_empty=True)},
    credited AS (SELECT s.*, a.name AS artist FROM new_songs s JOIN new_artists a USING (artist_id)),
    {log_tables_cte("credited", row_mode=True)}, {_LAST_LEVELS_CTE}
SELECT p.*, s.title, a.name AS artist_name, u.first_name, l.level AS user_level
FROM new_plays p
LEFT JOIN new_songs s ON s.song_id = p.song_id
LEFT JOIN new_artists a ON a.artist_id = p.artist_id
LEFT JOIN new_users u ON u.user_id = p.user_id
LEFT JOIN last_levels l ON l.user_id = p.user_id
"""

TABLE_COUNTS_AFTER_LOAD = f"WITH {_STAR_SCHEMA_CTE} " + " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, count(*) AS n_rows,
        count(DISTINCT ({", ".join(spec.key)})) AS n_keys,
        {" + ".join(f"count(*) - count({name})" for name in spec.names)} AS n_null_cells
    FROM {_NEW_TABLES[spec.name]}""" for spec in STAR_TABLES
)

MERGED_CATALOG = f"""
WITH {catalog_cte()}
SELECT 'songs' AS table_name, song_id AS row_id, title AS name, artist_id, year, duration,
    NULL::VARCHAR AS location, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, is_new
FROM {merge_new_rows_sql("stored_songs", "new_songs", "song_id")}
UNION ALL
SELECT 'artists', artist_id, name, NULL, NULL, NULL, location, latitude, longitude, is_new
FROM {merge_new_rows_sql("stored_artists", "new_artists", "artist_id")}
"""

MERGED_PLAYS = f"""
WITH {log_tables_cte("stored_songs")}
SELECT p.*, u.last_name, u.level AS user_level, t.week, t.weekday
FROM {merge_new_rows_sql("stored_plays", "new_plays", "start_time, user_id")} p
LEFT JOIN {merge_new_rows_sql("stored_users", "new_users", "user_id")} u ON u.user_id = p.user_id
LEFT JOIN {merge_new_rows_sql("stored_times", "new_times", "start_time")} t ON t.start_time = p.start_time
"""

USERS_WITH_UPDATED_LEVELS = f"""
WITH {log_tables_cte("stored_songs")}, {_LAST_LEVELS_CTE}
SELECT u.user_id, first_name, last_name, gender,
    CASE WHEN l.user_id IS NULL THEN u.level ELSE l.level END AS level,
    CASE WHEN is_new THEN 'inserted'
        WHEN l.user_id IS NOT NULL AND l.level IS DISTINCT FROM u.level THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM {merge_new_rows_sql("stored_users", "new_users", "user_id")} u
LEFT JOIN last_levels l ON l.user_id = u.user_id
"""

QUARANTINE_OUTCOMES = f"""
WITH repaired AS (
        SELECT quarantine_id, repair_id, tree, file_path, (q.line_no, quarantine_id) AS line_no, r.body
        FROM stored_quarantine q LEFT JOIN line_repairs r USING (quarantine_id)
        QUALIFY row_number() OVER (PARTITION BY quarantine_id ORDER BY repair_id DESC) = 1),
    {json_cte("song", "(FROM repaired WHERE tree = 'song')")},
    {json_cte("log", "(FROM repaired WHERE tree = 'log')")},
    {catalog_cte("song_parsed")},
    all_songs AS {merge_new_rows_sql("stored_songs", "new_songs", "song_id")},
    {log_tables_cte("all_songs", "log_parsed")},
    added AS (
        (SELECT line_no, song_id, artist_id, NULL::TIMESTAMP AS start_time, NULL::BIGINT AS user_id
         FROM clean_songs ANTI JOIN stored_songs USING (song_id) WHERE NOT too_long {qualify_first_per_key("song_id")})
        UNION ALL BY NAME
        (SELECT line_no FROM clean_artists ANTI JOIN stored_artists USING (artist_id)
         WHERE NOT too_long {qualify_first_per_key("artist_id")})
        UNION ALL BY NAME
        (SELECT line_no FROM logged_plays ANTI JOIN stored_times USING (start_time)
         WHERE start_time IS NOT NULL {qualify_first_per_key("start_time")})
        UNION ALL BY NAME
        (SELECT line_no FROM clean_users ANTI JOIN stored_users USING (user_id)
         WHERE NOT too_long {qualify_first_per_key("user_id")})
        UNION ALL BY NAME
        (SELECT line_no, song_id, artist_id, start_time, user_id
         FROM first_plays JOIN new_plays USING (start_time, user_id)
         ANTI JOIN stored_plays USING (start_time, user_id))),
    released AS (
        SELECT line_no, 'released' AS fate FROM song_parsed
        UNION ALL SELECT line_no, 'released' FROM log_parsed)
SELECT quarantine_id, repair_id, coalesce(fate, if(repair_id IS NULL, 'waiting', 'still_bad')) AS outcome,
    count(a.line_no)::INT AS n_added, max(song_id) AS song_id, max(artist_id) AS artist_id,
    max(start_time) AS start_time, max(user_id) AS user_id
FROM repaired r LEFT JOIN released USING (line_no) LEFT JOIN added a ON a.line_no = r.line_no
GROUP BY ALL
"""
