"""Small synthetic test datasets made up mostly of edge cases.

Values are sampled from short lists to produce duplicate keys, ranking ties and ambiguous lookups.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.jobs.dataset import SCHEMAS
from playmart.schemas import LOG_SCHEMA, SONG_SCHEMA

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
EPOCH = datetime(1970, 1, 1)

TITLES = [
    "Intro",
    "Intro",
    "intro ",
    "R&B",
    "R&amp;B",
    "Twin",
    "Zoë  \t😀",
    "zoë 😀",
    "～",
    "",
    None,
]
NAMES = [
    "Ann",
    "ann ",
    "Bo & Co",
    "Bo &amp; Co",
    "<b>Cy</b>",
    "<!-- -->",
    "😀",
    "～",
    " ",
    "",
    None,
]
PLACES = [
    "Rome",
    " Rome",
    'a|"b"\nc',
    "x\r\ny",
    "back\\slash",
    "NULL",
    "<script>",
    "",
    None,
]
DURATIONS = [
    100.5,
    100.5,
    101.5,
    102.5,
    98.5,
    7.99,
    8.0,
    0.0,
    -1.0,
    86400.0,
    1e300,
    math.nan,
    None,
]
SONG_IDS = [f"S{number}" for number in range(14)] + ["s1", "S&amp;", "S😀", "S～", ""]
ARTIST_IDS = [f"A{number}" for number in range(8)] + ["a1", ""]
USER_IDS = [
    "1",
    "1",
    "1",
    "01",
    "2",
    "3",
    "4",
    "0",
    "9" * 18,
    "9" * 19,
    "5\n",
    "-1",
    "٣",
    "",
    None,
]
LEVELS = ["free", "free", "paid", "paid", "Paid", "", "x" * 33, None]
PAGES = ["NextSong"] * 8 + ["Upgrade", "Submit Upgrade", "Home", "NextSong ", None]

# Covers calendar and ISO year boundaries, and the daylight saving time gap in New York.
BASE_TIMESTAMPS = [
    datetime(2018, 12, 30, 23),
    datetime(2018, 12, 31, 23),
    datetime(2019, 1, 2),
] + [
    datetime(2019, 1, 7),
    datetime(2019, 1, 31, 23, 30),
    datetime(2019, 3, 10, 1, 30),
]
OFFSETS_MILLIS = [
    0,
    1,
    50_250,
    101_000,
    1_800_000,
    1_800_002,
    3_599_999,
    3_600_000,
    5_400_001,
]
EXTREME_MILLIS = [
    None,
    -1,
    0,
    1_546_300_800,
    253_402_300_799_999,
    253_402_300_800_000,
    -(2**63),
]


def write_empty_dataset(folder):
    for name in SCHEMAS:
        _write(folder, name, [])


def write_awkward_dataset(folder, seed=0):
    pick = random.Random(seed).choice

    def make_timestamp():
        return pick(BASE_TIMESTAMPS) + timedelta(milliseconds=pick(OFFSETS_MILLIS))

    def make_log_event():
        millis = (make_timestamp() - EPOCH) // timedelta(milliseconds=1)
        return {
            "artist": pick(NAMES),
            "firstname": pick([*NAMES, "&" * 13]),
            "lastname": pick(NAMES),
            "gender": pick(["F", "M", "😀", "", "<", None]),
            "iteminsession": pick([0, 1, 2, 5, 2**31 - 1, -(2**31), None]),
            "length": pick([*DURATIONS, -0.0]),
            "level": pick(LEVELS),
            "location": pick(PLACES),
            "page": pick(PAGES),
            "registration": pick([1.5e12, -0.5, 1e300, math.inf, math.nan, None]),
            "sessionid": pick([1, 2, 3, None]),
            "song": pick(TITLES),
            "status": pick([200, 200, 404, None]),
            "ts": pick([millis] * 8 + [pick(EXTREME_MILLIS)]),
            "useragent": pick(PLACES),
            "userid": pick(USER_IDS),
        }

    def make_song_record():
        return {
            "artist_id": pick([*ARTIST_IDS, "A" * 65, None]),
            "artist_latitude": pick([1.5, math.nan, None]),
            "artist_location": pick([*PLACES, "p" * 257]),
            "artist_name": pick(NAMES),
            "song_id": pick([*SONG_IDS, "S&", "S" * 65, None]),
            "title": pick([*TITLES, "😀" * 256, "&" * 52]),
            "duration": pick(DURATIONS),
            "year": pick([0, 1999, 2005, None]),
        }

    def make_stored_play():
        return {
            "start_time": make_timestamp(),
            "user_id": pick([0, 1, 1, 2, 3, 6, 7, 8]),
            "level": pick(LEVELS),
            "song_id": pick([*SONG_IDS, None, None, None]),
            "artist_id": pick([*ARTIST_IDS, None]),
            "session_id": pick([1, 1, 2, None]),
            "location": pick(PLACES),
            "user_agent": pick(PLACES),
        }

    def make_json_line(row, schema):
        fields = {name: row.get(name.lower()) for name in schema.names}
        json_safe_fields = {
            k: v
            for k, v in fields.items()
            if not isinstance(v, float) or math.isfinite(v)
        }
        corrupt_fields = pick(
            [{}] * 9
            + [{"extra": [{"a": 1}]}, {"year": "soon", "ts": 1.5}, {"userId": 2}]
        )
        text = json.dumps(
            {**json_safe_fields, **corrupt_fields}, ensure_ascii=pick([True, False])
        )
        return {
            "body": pick(
                [text] * 20 + [text[:40], text + "}", f"[{text}]", "", " \t", "null"]
            )
        }

    def make_staged_csv():
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter="|", lineterminator=pick(["\n", "\r\n"]))
        writer.writerow(["any", "header"])
        for _ in range(pick([0, 3, 12])):
            corrupt_fields = pick(
                [{}] * 30 + [{"user_id": None}, {"session_id": "1.0"}, {"extra": 1}]
            )
            writer.writerow({**make_stored_play(), **corrupt_fields}.values())
        return buffer.getvalue() + pick(["", "", "", "\n", '"open'])

    def make_file_rows(paths, lines_per_file, make_row):
        return [
            {"file_path": path, "line_no": line_no, **make_row()}
            for path in paths
            for line_no in range(1, lines_per_file + 1)
        ][::-1]

    log_paths = [
        "l/2019-01-01-a.json",
        "l/2019-01-02 b+%41.json",
        "l/.x/2019-02-30.json",
        "l/z:%%.json",
    ]
    song_paths = [
        "s/A/1.json",
        "s/A/_B/2.json",
        "s/_a.json",
        "s/b.json.tmp",
        "s/c.JSON",
    ]
    plays = [make_stored_play() for _ in range(300)]
    tables = {
        "log_events": make_file_rows(log_paths, 200, make_log_event),
        "song_records": make_file_rows(song_paths, 16, make_song_record),
        "log_lines": make_file_rows(
            log_paths, 120, lambda: make_json_line(make_log_event(), LOG_SCHEMA)
        ),
        "song_lines": make_file_rows(
            song_paths, 20, lambda: make_json_line(make_song_record(), SONG_SCHEMA)
        )
        + [{"file_path": "s/blank.json", "line_no": 1, "body": ""}],
        "staged_csv": [
            {"file_path": f"w/{n}.csv", "body": make_staged_csv()} for n in range(25)
        ],
        "stored_plays": list(
            {(p["start_time"], p["user_id"]): p for p in plays}.values()
        ),
        "stored_times": [
            {
                "start_time": timestamp,
                "hour": pick([timestamp.hour] * 8 + [24, None]),
                "year": pick([timestamp.year] * 8 + [2019, None]),
                "weekday": timestamp.weekday(),
            }
            for timestamp in sorted({make_timestamp() for _ in range(90)})
        ],
        "stored_users": [
            {
                "user_id": user_id,
                "gender": pick(["F", "M", "", None]),
                "level": pick(LEVELS),
            }
            for user_id in (0, 1, 3, 6, 7, 50)
        ],
        "stored_songs": [
            {
                "song_id": song_id,
                "title": pick(TITLES[:2] + TITLES),
                "artist_id": pick([*ARTIST_IDS, None]),
                "year": pick([0, 1999, 2005, None]),
                "duration": pick(DURATIONS[:3] * 3 + DURATIONS),
            }
            for song_id in [*SONG_IDS[4:], *(f"T{number}" for number in range(30))]
        ],
        "stored_artists": [
            {"artist_id": artist_id, "name": pick(NAMES), "location": pick(PLACES)}
            for artist_id in ARTIST_IDS[2:]
        ],
        "pages": [
            {"page_id": page_id, "html": text}
            for page_id, text in enumerate(NAMES + PLACES)
        ],
    }
    tables["artist_pages"] = tables["pages"]
    source_types = [pick(["log"] * 4 + ["song", "other"]) for _ in range(250)]
    tables["stored_quarantine"] = [
        {
            "quarantine_id": -n,
            "tree": source_type,
            "file_path": pick("ab"),
            "line_no": pick(range(20)),
            "body": "{",
        }
        for n, source_type in enumerate(source_types)
    ]

    def make_repair(n):
        repaired_line = (
            make_json_line(make_song_record(), SONG_SCHEMA)
            if source_types[n] == "song"
            else make_json_line(make_log_event(), LOG_SCHEMA)
        )
        return {
            "quarantine_id": pick([-n] * 20 + [7, None]),
            **pick([repaired_line] * 20 + [{}, {"body": "{}"}]),
        }

    tables["line_repairs"] = [
        {"repair_id": n, **make_repair(pick(range(250)))} for n in range(500)
    ]
    for name, rows in tables.items():
        _write(folder, name, rows)


def _write(folder, name, rows):
    columns = [column.split() for column in SCHEMAS[name].replace("`", "").split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
