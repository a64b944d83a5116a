"""Tests for results that may vary by design: sketch estimates (against exact counts) and table previews."""

import json
import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playmart.jobs import auditing, reporting
from playmart.jobs.dataset import SNAPSHOT_NAMES
from playmart.reports import estimates
from tests.support import connect_duckdb

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["sf0.1", "awkward", "empty"], indirect=True
)


@parametrize_datasets
def test_listener_estimates_are_within_five_percent(spark, dataset):
    exact = connect_duckdb(dataset).sql("""
        SELECT artist_id, coalesce(period, 'all'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(start_time, '%Y-%m') AS period FROM stored_plays)
        WHERE artist_id IS NOT NULL GROUP BY artist_id, ROLLUP (period)
    """)
    exact = {row[:2]: row[2:] for row in exact.fetchall()}
    rows = reporting.approx_listeners(spark, dataset).collect()
    assert {row[:2]: row.n_plays for row in rows} == {
        key: n for key, (n, _) in exact.items()
    }
    errors = [
        abs(r.n_listeners - exact[r[:2]][1]) / max(2, 0.05 * exact[r[:2]][1])
        for r in rows
    ]
    assert sum(error > 1 for error in errors) <= math.ceil(len(rows) / 100)
    assert all(error <= 3 for error in errors) and all(
        row.n_listeners >= 1 for row in rows
    )


@parametrize_datasets
def test_finds_all_heavy_hitters(spark, dataset):
    exact = connect_duckdb(dataset).sql("""
        SELECT artist, song, count(*) FROM log_events
        WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
    """)
    assert_heavy_hitters_match(
        reporting.approx_heavy_songs(spark, dataset), exact.fetchall()
    )


def test_finds_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    song = F.when(F.col("id") % 5 == 0, F.floor(F.sqrt("id") / 20)).otherwise(
        -F.col("id")
    )
    events = spark.range(400_000, numPartitions=6).select(
        F.lit("NextSong").alias("page"),
        F.lit('"').alias("artist"),
        song.cast("string").alias("song"),
    )
    assert_heavy_hitters_match(
        estimates.find_frequent_songs(events),
        events.groupBy("artist", "song").count().collect(),
    )


def assert_heavy_hitters_match(reported, exact):
    exact = {(artist, song): n for artist, song, n in exact}
    total = sum(exact.values())
    reported = {(row.artist, row.song): row for row in reported.collect()}
    assert {pair for pair, n in exact.items() if n >= 0.002 * total} <= set(reported)
    for pair, row in reported.items():
        assert row.n_total == total and exact[pair] >= 0.001 * total
        assert abs(row.n_estimate - exact[pair]) <= 0.001 * total


@parametrize_datasets
def test_quantile_rank_error_is_within_tolerance(spark, dataset):
    lengths = connect_duckdb(dataset).sql("""
        SELECT level, list(length ORDER BY length) FROM log_events
        WHERE page = 'NextSong' AND level IN ('free', 'paid') AND isfinite(length) GROUP BY level
    """)
    lengths = dict(lengths.fetchall())
    rows = reporting.approx_length_quantiles(spark, dataset).collect()
    assert len(rows) == 6 * len(lengths)
    for level, percentile, value, n in rows:
        min_rank = bisect_left(lengths[level], value) + 1
        max_rank = bisect_right(lengths[level], value)
        assert n == len(lengths[level]) and min_rank <= max_rank
        assert (
            min_rank - (0.002 * n + 1)
            <= percentile / 100 * n
            <= max_rank + (0.002 * n + 1)
        )


@parametrize_datasets
def test_previews_contain_only_stored_rows(spark, dataset):
    previews = auditing.preview_tables(spark, dataset).collect()
    connection = connect_duckdb(dataset)
    for name in SNAPSHOT_NAMES.values():
        stored = connection.sql(f"SELECT * FROM {name}")
        rows = {tuple("NaN" if v != v else v for v in row) for row in stored.fetchall()}
        table_previews = [preview for preview in previews if preview.table_name == name]
        assert sorted(preview.row_no for preview in table_previews) == list(
            range(1, min(len(rows), 5) + 1)
        )
        for preview in table_previews:
            values = json.loads(preview.row_json)
            if "start_time" in values:
                values["start_time"] = datetime.fromisoformat(values["start_time"])
            assert (
                preview.n_rows == len(rows)
                and tuple(map(values.get, stored.columns)) in rows
            )
