"""DuckDB SQL equivalents of the jobs in :mod:`playmart.jobs.reporting`."""

from playmart.jobs.common_sql import (
    catalog_cte,
    events_cte,
    qualify_first_per_key,
    normalized,
    log_tables_cte,
)

_NEXT_PLAY_CTE = """followed AS (
    SELECT song_id, lead(song_id) OVER session AS next_song_id,
        (epoch_us(lead(start_time) OVER session) - epoch_us(start_time)) / 1e6 AS seconds
    FROM stored_plays WHERE session_id IS NOT NULL
    WINDOW session AS (PARTITION BY user_id, session_id ORDER BY start_time))"""


def _play_counts_sql(
    plays: str, songs: str, artists: str, condition: str = "true"
) -> str:
    return f"""
    SELECT a.name, s.title, count(*) AS n_played
    FROM {plays} p
    LEFT JOIN {songs} s ON s.song_id = p.song_id
    LEFT JOIN {artists} a ON a.artist_id = p.artist_id
    WHERE {condition} GROUP BY ALL"""


def _top_ten_sql(counts_sql: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY n_played DESC, name NULLS LAST, title NULLS LAST)::INT AS rank, *
    FROM ({counts_sql}) ORDER BY rank LIMIT 10"""


def _funnel_stage_cte(stage_no: int, condition: str) -> str:
    return f"""stage{stage_no} AS (
    SELECT user_id, entered, min(ts) AS reached
    FROM steps JOIN stage{stage_no - 1} before USING (user_id)
    WHERE {condition} AND ts >= before.reached GROUP BY user_id, entered)"""


def _pagerank_iteration_cte(iteration: int) -> str:
    return f"""scores{iteration} AS MATERIALIZED (
    SELECT song_id, n_in, n_out, 0.15 / n_nodes + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores{iteration - 1} WHERE n_out = 0) / n_nodes) AS score
    FROM nodes LEFT JOIN (
        SELECT next_song_id AS song_id, sum(score / n_out) AS received
        FROM moves JOIN scores{iteration - 1} USING (song_id) GROUP BY next_song_id) USING (song_id))"""


PLAY_COUNTS = _play_counts_sql("stored_plays", "stored_songs", "stored_artists")

TOP_SONGS = _top_ten_sql(
    _play_counts_sql(
        "stored_plays",
        "stored_songs",
        "stored_artists",
        "start_time IN (SELECT start_time FROM stored_times WHERE year = 2019)",
    )
)

TOP_SONGS_OF_RAW_LOG = (
    f"WITH {catalog_cte()}, {log_tables_cte('new_songs')}"
    + _top_ten_sql(
        _play_counts_sql(
            "new_plays", "new_songs", "new_artists", "year(start_time) = 2019"
        )
    )
)

WIDE_PLAYS = """
SELECT p.start_time, p.user_id, p.level, p.song_id, p.artist_id, p.session_id,
    s.title, s.year AS song_year, s.duration, a.name AS artist_name, a.location AS artist_location,
    u.first_name, u.last_name, u.gender, u.level AS user_level,
    t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM stored_plays p
LEFT JOIN stored_songs s ON s.song_id = p.song_id
LEFT JOIN stored_artists a ON a.artist_id = p.artist_id
LEFT JOIN stored_users u ON u.user_id = p.user_id
LEFT JOIN stored_times t ON t.start_time = p.start_time
"""

WEEKLY_CHART = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, song_id)::INT AS rank
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS n_plays,
            count(DISTINCT user_id) AS n_listeners
        FROM stored_plays WHERE song_id IS NOT NULL GROUP BY ALL))
SELECT r.week_start, r.rank, r.song_id, s.title, r.n_plays, r.n_listeners, b.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked b ON b.song_id = r.song_id AND b.week_start = r.week_start - 7
LEFT JOIN stored_songs s ON s.song_id = r.song_id
WHERE r.rank <= 10
"""

TOP_ARTISTS_BY_LOCATION = """
SELECT c.location,
    row_number() OVER (PARTITION BY c.location ORDER BY n_plays DESC, artist_id)::INT AS rank,
    artist_id, name, n_plays, n_plays / sum(n_plays) OVER (PARTITION BY c.location) AS share
FROM (
    SELECT location, artist_id, count(*) AS n_plays FROM stored_plays
    WHERE location IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL) c
LEFT JOIN stored_artists USING (artist_id)
QUALIFY rank <= 3
"""

ARTIST_SUMMARY = """
SELECT a.artist_id, a.name, count(DISTINCT s.song_id) AS n_songs,
    min(year) FILTER (year > 0) AS first_year, max(year) FILTER (year > 0) AS last_year,
    count(p.song_id) AS n_plays, count(*) FILTER (p.song_id IS NULL) AS n_unplayed
FROM stored_artists a
JOIN stored_songs s ON s.artist_id = a.artist_id
LEFT JOIN stored_plays p ON p.song_id = s.song_id
GROUP BY a.artist_id, a.name
"""

ARTIST_CLUSTERS = f"""
WITH RECURSIVE
    credits AS (
        SELECT DISTINCT artist_id, nullif({normalized("artist_name")}, '') AS name
        FROM song_records WHERE artist_id <> ''),
    reach(artist_id, other) AS (
        SELECT artist_id, artist_id FROM credits
        UNION
        SELECT r.artist_id, b.artist_id
        FROM reach r JOIN credits a ON a.artist_id = r.other JOIN credits b ON b.name = a.name)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(name) FROM credits c WHERE c.artist_id = reach.artist_id) AS n_names
FROM reach GROUP BY artist_id
"""

PLAYS_BY_HOUR_OF_WEEK = """
SELECT c.weekday, c.hour, count(user_id) AS n_plays, count(*) FILTER (level = 'paid') AS n_paid,
    count(DISTINCT user_id) AS n_users
FROM (SELECT (range // 24)::INT AS weekday, (range % 24)::INT AS hour FROM range(168)) c
LEFT JOIN (SELECT * FROM stored_plays JOIN stored_times USING (start_time)) USING (weekday, hour)
GROUP BY c.weekday, c.hour
"""

PLAYS_CUBE = """
SELECT month_start, level, gender, grouping(month_start) = 1 AS all_months,
    grouping(level) = 1 AS all_levels, grouping(gender) = 1 AS all_genders, count(*) AS n_plays,
    count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs
FROM (
    SELECT date_trunc('month', start_time)::DATE AS month_start, p.level, gender, user_id, song_id
    FROM stored_plays p LEFT JOIN stored_users USING (user_id))
GROUP BY CUBE (month_start, level, gender) HAVING count(*) > 0
"""

DAILY_PEAKS = """
WITH spans AS (
        SELECT start_time, start_time + to_seconds(ceil(duration)) AS end_time
        FROM stored_plays JOIN stored_songs USING (song_id) WHERE duration > 0 AND duration <= 86400),
    levels AS (
        SELECT instant, change, sum(change) OVER (ORDER BY instant)::BIGINT AS running
        FROM (
            SELECT start_time AS instant, 1 AS change FROM spans
            UNION ALL SELECT end_time, -1 FROM spans))
SELECT instant::DATE AS play_date, count(*) AS n_plays, max(running) AS peak,
    first(instant ORDER BY running DESC, instant) AS peak_time
FROM levels WHERE change = 1 GROUP BY play_date
"""

LISTENING_SUMMARY = """
WITH streaks AS (
        SELECT user_id, count(*) AS n_days
        FROM (
            SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
            FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM stored_plays))
        GROUP BY user_id, streak),
    favourites AS (
        SELECT user_id, artist_id FROM stored_plays WHERE artist_id IS NOT NULL
        GROUP BY user_id, artist_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1)
SELECT u.user_id, u.level, count(start_time) AS n_plays, count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT song_id) AS n_songs, min(start_time) AS first_play, max(start_time) AS last_play,
    count(DISTINCT start_time::DATE) AS n_days,
    (SELECT coalesce(max(s.n_days), 0) FROM streaks s WHERE s.user_id = u.user_id) AS longest_streak,
    (SELECT f.artist_id FROM favourites f WHERE f.user_id = u.user_id) AS top_artist_id
FROM stored_users u LEFT JOIN stored_plays p ON p.user_id = u.user_id
GROUP BY u.user_id, u.level
"""

ACTIVE_USERS = """
WITH visits AS (
        SELECT DISTINCT user_id, start_time::DATE AS day,
            min(start_time::DATE) OVER (PARTITION BY user_id) AS first_day
        FROM stored_plays),
    calendar AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS play_date
        FROM visits)
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = play_date) AS new_users
FROM calendar LEFT JOIN visits ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
"""

COHORT_RETENTION = """
WITH weeks AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week FROM stored_plays))
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(*) AS n_active, count(*) / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY 1)
    USING (cohort_week)
GROUP BY 1, 2, 3
"""

LEVEL_HISTORY = f"""
WITH {events_cte()},
    levels AS (
        SELECT user_id, start_time, level FROM typed_events
        WHERE start_time IS NOT NULL AND user_id > 0 AND level IN ('free', 'paid')
        {qualify_first_per_key("user_id, start_time")}),
    starts AS (
        SELECT *,
            level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY start_time) AS is_new
        FROM levels),
    numbered AS (
        SELECT *, sum(is_new::INT) OVER (PARTITION BY user_id ORDER BY start_time)::INT AS version_no
        FROM starts)
SELECT user_id, version_no, level, min(start_time) AS valid_from,
    lead(min(start_time)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to,
    count(*) AS n_events
FROM numbered GROUP BY user_id, version_no, level
"""

UPGRADE_FUNNEL = f"""
WITH {events_cte()},
    steps AS (SELECT * FROM typed_events WHERE start_time IS NOT NULL AND user_id > 0),
    stage1 AS (
        SELECT user_id, min(ts) AS entered, min(ts) AS reached FROM steps
        WHERE page = 'NextSong' AND level = 'free' GROUP BY user_id),
    {_funnel_stage_cte(2, "page = 'Upgrade'")},
    {_funnel_stage_cte(3, "page = 'Submit Upgrade'")},
    {_funnel_stage_cte(4, "page = 'NextSong' AND level = 'paid'")}
""" + " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_users,
        count(*) / nullif((SELECT count(*) FROM stage1), 0) AS share,
        avg((reached - entered) / 3600000) AS mean_hours
    FROM stage{stage_no}"""
    for stage_no, stage in enumerate(
        ["free_play", "upgrade_page", "submitted", "paid_play"], start=1
    )
)

SESSION_SUMMARY = f"""
WITH {events_cte()}
SELECT user_id, sessionid AS session_id, min(start_time) AS started_at, max(start_time) AS ended_at,
    count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
    list(page ORDER BY start_time, item NULLS LAST, page NULLS LAST)[1] AS entry_page,
    list(page ORDER BY start_time, item NULLS LAST, page NULLS LAST)[-1] AS exit_page,
    coalesce(max(item) - min(item) + 1 - count(DISTINCT item), 0) AS n_missing
FROM (
    SELECT DISTINCT user_id, sessionid, start_time, iteminsession::BIGINT AS item, page
    FROM typed_events WHERE start_time IS NOT NULL AND sessionid IS NOT NULL AND user_id > 0)
GROUP BY user_id, sessionid
"""

SKIP_RATES = f"""
WITH {_NEXT_PLAY_CTE}
SELECT song_id, title, count(*) AS n_judged, count(*) FILTER (seconds < duration / 2) AS n_skipped,
    n_skipped / n_judged AS skip_rate
FROM followed JOIN stored_songs USING (song_id)
WHERE seconds IS NOT NULL AND isfinite(duration) AND duration > 0
GROUP BY song_id, title
"""

SONG_TRANSITIONS = f"""
WITH {_NEXT_PLAY_CTE}
SELECT song_id, next_song_id, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY song_id) AS probability,
    row_number() OVER (PARTITION BY song_id ORDER BY count(*) DESC, next_song_id)::INT AS rank
FROM followed WHERE song_id IS NOT NULL AND next_song_id IS NOT NULL
GROUP BY song_id, next_song_id
"""

SIMILAR_SONGS = """
WITH heard AS (
    SELECT user_id, session_id, song_id, count(*) OVER (PARTITION BY song_id) AS n
    FROM stored_plays WHERE session_id IS NOT NULL AND song_id IS NOT NULL
    GROUP BY user_id, session_id, song_id)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) / sqrt(a.n * b.n) AS similarity
FROM heard a JOIN heard b USING (user_id, session_id)
WHERE a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.n, b.n HAVING count(*) >= 2
"""

SONG_SCORES = f"""
WITH {_NEXT_PLAY_CTE},
    moves AS MATERIALIZED (SELECT * FROM followed WHERE song_id <> next_song_id),
    nodes AS MATERIALIZED (
        SELECT song_id, count(*) FILTER (arrives) AS n_in, count(*) FILTER (NOT arrives) AS n_out,
            count(*) OVER () AS n_nodes
        FROM (
            SELECT song_id, false AS arrives FROM moves UNION ALL SELECT next_song_id, true FROM moves)
        GROUP BY song_id),
    scores0 AS (SELECT song_id, n_out, 1 / n_nodes AS score FROM nodes),
    {", ".join(_pagerank_iteration_cte(iteration) for iteration in range(1, 21))}
SELECT song_id, score, n_in, n_out FROM scores20
"""
