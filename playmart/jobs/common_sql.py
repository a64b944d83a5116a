"""DuckDB SQL fragments shared by the queries of several jobs.

The queries favour simplicity over speed, using whole-partition windows and correlated subqueries,
so that they are an independent check on the Spark plans.
"""

from playmart.functions.text import ALLOWED_TAGS
from playmart.schemas import TREE_SCHEMAS

PLAY_COLUMNS = (
    "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
)
USER_ID = "CASE WHEN regexp_full_match(userid, '[0-9]{1,18}') THEN TRY_CAST(userid AS BIGINT) END"

_TOKENS = (
    f"(?s)</?(?:{'|'.join(ALLOWED_TAGS)})>"
    "|&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);|[^<>&]+|."
)


def sanitized(text: str) -> str:
    tokens = f"regexp_extract_all(regexp_replace({text}, '(?s)<!--.*?-->', '', 'g'), '{_TOKENS}')"
    escape = "CASE t WHEN '&' THEN '&amp;' WHEN '<' THEN '&lt;' WHEN '>' THEN '&gt;' ELSE t END"
    joined = f"array_to_string(list_transform({tokens}, lambda t: {escape}), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({joined}, '') END"


def cleaned(text: str, keep_empty: bool = False) -> str:
    return sanitized(text) if keep_empty else f"nullif({sanitized(text)}, '')"


def normalized(text: str) -> str:
    return rf"trim(regexp_replace(lower({text}), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def nan_to_null(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def millis_to_timestamp(millis: str) -> str:
    in_range = f"{millis} BETWEEN -62135596800000 AND 253402300799999"
    return f"epoch_ms(CAST(CASE WHEN {in_range} THEN {millis} END AS BIGINT))"


def qualify_first_per_key(key: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_path, line_no) = 1"


def events_cte(source: str = "log_events") -> str:
    """Build the ``typed_events`` and ``logged_plays`` CTEs, adding ``start_time`` and ``user_id``."""
    return f"""
    typed_events AS (SELECT *, {millis_to_timestamp("ts")} AS start_time, {USER_ID} AS user_id FROM {source}),
    logged_plays AS (SELECT * FROM typed_events WHERE page = 'NextSong')"""


def catalog_cte(source: str = "song_records", keep_empty: bool = False) -> str:
    """Build ``clean_songs`` and ``clean_artists``, deduplicated into ``new_songs`` and ``new_artists``."""
    return f"""
    clean_songs AS (
        SELECT *, coalesce(
            length(song_id) > 64 OR length(artist_id) > 64 OR length(title) > 256, false
        ) AS too_long
        FROM (
            SELECT file_path, line_no, {cleaned("r.song_id", keep_empty)} AS song_id,
                {cleaned("r.title", keep_empty)} AS title,
                {cleaned("r.artist_id", keep_empty)} AS artist_id,
                year, {nan_to_null("r.duration")} AS duration
            FROM {source} r)
        WHERE song_id IS NOT NULL),
    new_songs AS (
        SELECT song_id, title, artist_id, year, duration
        FROM clean_songs WHERE NOT too_long {qualify_first_per_key("song_id")}),
    clean_artists AS (
        SELECT *, coalesce(
            length(artist_id) > 64 OR length(name) > 256 OR length(location) > 256, false
        ) AS too_long
        FROM (
            SELECT file_path, line_no, {cleaned("r.artist_id", keep_empty)} AS artist_id,
                {cleaned("artist_name", keep_empty)} AS name,
                {cleaned("artist_location", keep_empty)} AS location,
                {nan_to_null("artist_latitude")} AS latitude,
                {nan_to_null("artist_longitude")} AS longitude
            FROM {source} r)
        WHERE artist_id IS NOT NULL),
    new_artists AS (
        SELECT artist_id, name, location, latitude, longitude
        FROM clean_artists WHERE NOT too_long {qualify_first_per_key("artist_id")})"""


def time_dimension_sql(source: str) -> str:
    return f"""
        SELECT DISTINCT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
            week(start_time)::INT AS week, month(start_time)::INT AS month,
            year(start_time)::INT AS year, (isodow(start_time) - 1)::INT AS weekday
        FROM {source} WHERE start_time IS NOT NULL"""


def log_tables_cte(
    songs: str, source: str = "log_events", row_mode: bool = False
) -> str:
    """Build the event CTEs and derive ``new_times``, ``clean_users``, ``new_users`` and ``new_plays``."""
    artist_condition = "AND s.artist = p.artist" if row_mode else ""
    return f"""{events_cte(source)},
    new_times AS ({time_dimension_sql("logged_plays")}),
    clean_users AS (
        SELECT *, coalesce(length(first_name) > 64 OR length(last_name) > 64
            OR length(gender) > 1 OR length(level) > 32, false) AS too_long
        FROM (
            SELECT file_path, line_no, user_id, {cleaned("firstname", row_mode)} AS first_name,
                {cleaned("lastname", row_mode)} AS last_name,
                {cleaned("p.gender", row_mode)} AS gender, {cleaned("p.level", row_mode)} AS level
            FROM logged_plays p WHERE user_id > 0)),
    new_users AS (
        SELECT user_id, first_name, last_name, gender, level
        FROM clean_users WHERE NOT too_long {qualify_first_per_key("user_id")}),
    first_plays AS (
        SELECT * FROM logged_plays WHERE start_time IS NOT NULL AND user_id IS NOT NULL
        {qualify_first_per_key("start_time, user_id")}),
    new_plays AS (
        SELECT start_time, user_id, {cleaned("p.level", row_mode)} AS level, s.song_id, s.artist_id,
            sessionid AS session_id, {cleaned("p.location", row_mode)} AS location,
            {cleaned("useragent", row_mode)} AS user_agent
        FROM first_plays p LEFT JOIN {songs} s ON {song_join_condition("p", "s")} {artist_condition}
        QUALIFY row_number() OVER (PARTITION BY start_time, user_id ORDER BY s.song_id) = 1)"""


def song_join_condition(play_alias: str, song_alias: str) -> str:
    return (
        f"{song_alias}.title = {play_alias}.song AND {song_alias}.duration = {play_alias}.length"
        f" AND NOT isnan({song_alias}.duration)"
    )


def merge_new_rows_sql(target: str, source: str, key: str) -> str:
    """Build a subquery of all target rows plus source rows with new keys, flagged by ``is_new``."""
    return f"""(
        SELECT *, false AS is_new FROM {target}
        UNION ALL SELECT n.*, true FROM {source} n ANTI JOIN {target} USING ({key}))"""


def json_cte(tree: str, source: str | None = None) -> str:
    """Build the ``<tree>_objects``, ``<tree>_checked`` (with ``bad_field``) and ``<tree>_parsed`` CTEs."""
    field_types = {
        field.name: field.dataType.simpleString() for field in TREE_SCHEMAS[tree]
    }
    type_mismatch_cases = " ".join(
        f"WHEN json_type(doc, '$.{name}') <> 'NULL' AND ("
        f"json_type(doc, '$.{name}') NOT IN ('BIGINT', 'UBIGINT', '{data_type.upper()}')"
        f" OR TRY_CAST(json_extract_string(doc, '$.{name}') AS {data_type}) IS NULL) THEN '{name}'"
        for name, data_type in sorted(field_types.items())
        if data_type != "string"
    )
    typed_columns = ", ".join(
        f"TRY_CAST(json_extract_string(doc, '$.{name}') AS {data_type}) AS {name.lower()}"
        for name, data_type in field_types.items()
    )
    return rf"""
    {tree}_objects AS (
        SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]') THEN body END AS doc
        FROM {source or f"(FROM {tree}_lines WHERE ends_with(file_path, '.json'))"}
        WHERE regexp_matches(body, '[^ \t\n\v\f\r]')),
    {tree}_checked AS (SELECT *, CASE {type_mismatch_cases} END AS bad_field FROM {tree}_objects),
    {tree}_parsed AS (
        SELECT file_path, line_no, {typed_columns}
        FROM {tree}_checked WHERE doc IS NOT NULL AND bad_field IS NULL)"""


# Defines ``staged_rows``: records from valid staging files, with ``file_path`` and ``line_no``.
STAGED_CTE = r"""
    staged_texts AS (
        SELECT file_path, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
        FROM (
            SELECT file_path, regexp_extract_all(body, '(?:[^"\r\n]|"[^"]*")+') AS texts
            FROM staged_csv WHERE len(regexp_extract_all(body, '"')) % 2 = 0)),
    staged_fields AS (
        SELECT file_path, line_no, list_transform(
            regexp_extract_all(text || '|', '((?:[^"|]|"[^"]*")*)[|]', 1),
            lambda v: nullif(if(regexp_full_match(v, '("[^"]*")+'), replace(v[2:-2], '""', '"'), v), '')
        ) AS f
        FROM staged_texts WHERE line_no > 1),
    staged_rows AS (
        SELECT file_path, line_no, TRY_CAST(f[1] AS TIMESTAMP) AS start_time,
            TRY_CAST(f[2] AS BIGINT) AS user_id, f[3] AS level, f[4] AS song_id, f[5] AS artist_id,
            TRY_CAST(f[6] AS BIGINT) AS session_id, f[7] AS location, f[8] AS user_agent
        FROM staged_fields
        QUALIFY bool_and(
            len(f) = 8
            AND (f[1] IS NULL OR start_time IS NOT NULL
                AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?'))
            AND (f[2] IS NULL OR user_id IS NOT NULL AND regexp_full_match(f[2], '[+-]?\d+'))
            AND (f[6] IS NULL OR session_id IS NOT NULL AND regexp_full_match(f[6], '[+-]?\d+'))
        ) OVER (PARTITION BY file_path))"""
