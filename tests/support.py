"""Helpers for building small inputs and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq

from playmart.jobs.dataset import SCHEMAS

BASE_TIME = datetime(2019, 1, 1)
BASE_TIME_MILLIS = 1_546_300_800_000
# File names that Spark's built-in data sources would skip or fail on.
EDGE_CASE_FILE_NAMES = [
    "_b.json",
    "_late/c.json",
    ".d/e/.json",
    "100%%done.json",
    "%%part1-a.json",
    "12:00/[a]:b.json",
]


def timestamp_at(**offset):
    """Return the timestamp at the given offset from the start of 2019."""
    return BASE_TIME + timedelta(**offset)


def table(spark, name, rows):
    """Create a dataset table from dicts. Missing columns are null, and raw rows get sequential line numbers."""
    column_names = [
        column.split()[0] for column in SCHEMAS[name].replace("`", "").split(", ")
    ]
    records = [
        {"file_path": "a", "line_no": line_no, **row}
        for line_no, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        [tuple(map(row.get, column_names)) for row in records], SCHEMAS[name]
    )


def make_play_event(offset_millis, userid, **fields):
    """Create a song play event ``offset_millis`` after the start of 2019."""
    return {
        "page": "NextSong",
        "ts": BASE_TIME_MILLIS + offset_millis,
        "userid": userid,
        **fields,
    }


def write_files(root, files):
    root.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)


def normalize_rows(rows):
    """Return rows as sorted tuples. The ordering puts nulls first and ignores rounding errors."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(df, *columns):
    return normalize_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def values_equal(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
        return a == b and type(a) is type(b)

    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the dataset tables in ``data_dir`` registered.

    Tables are loaded through Arrow because, when reading Parquet directly, DuckDB infers from
    the file statistics that no value is NaN.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return connection


def get_final_plan(df):
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
