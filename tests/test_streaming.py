"""Tests for streaming queries with late data, replayed batches and failure recovery."""

import json
import os
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.jobs.dataset import SCHEMAS
from playmart.streaming import counts, levels, matches, stretches
from playmart.streaming.loads import stream_file_tree
from playmart.streaming.runner import Schedule, split_into_batches
from playmart.warehouse.specs import QUARANTINE, SONGPLAYS, SONGS, TIME, USERS
from playmart.warehouse.store import Warehouse
from tests.support import (
    BASE_TIME_MILLIS,
    EDGE_CASE_FILE_NAMES,
    timestamp_at,
    make_play_event,
    collect_sorted_rows,
    table,
    write_files,
)

MINUTE = 60_000
DAY = 24 * 60 * MINUTE


class StreamSource:
    """A Parquet streaming source for a dataset table that tests can append rows to."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.folder = write_files(folder / name, {})
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(self.folder)

    def land(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def events(spark, tmp_path):
    return StreamSource(spark, tmp_path, "log_events")


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "checkpoint"))


def fail_and_resume(start_query, table_name, after_writing):
    """Inject a failure just before or after a streaming query writes a table, then restart the query."""
    original_write = Warehouse._write

    def failing_write(self, spec, rows, overwrite=False):
        if spec.name != table_name:
            return original_write(self, spec, rows, overwrite)
        if after_writing:
            original_write(self, spec, rows, overwrite)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_write", failing_write)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_batches_contain_each_row_once_in_order(spark, n_rows):
    batches = split_into_batches(spark.range(n_rows), F.col("id"), 3)
    assert len(batches) == 3
    assert [
        row[0] for batch_df in batches for row in collect_sorted_rows(batch_df)
    ] == list(range(n_rows))


def test_replayed_or_interrupted_batch_adds_no_duplicates(
    warehouse, tmp_path, schedule
):
    def make_log_line(offset_millis, level):
        fields = {
            "page": "NextSong",
            "ts": BASE_TIME_MILLIS + offset_millis,
            "userId": 1,
            "level": level,
        }
        return json.dumps(fields) + "\n"

    root = write_files(
        tmp_path / "logs", {"1.json": make_log_line(0, "free") + "made-up bad line\n"}
    )
    fail_and_resume(
        lambda: stream_file_tree(warehouse, "log", root, schedule), "songplays", True
    )
    write_files(
        tmp_path / "logs",
        {"2/2.json": make_log_line(0, "paid") + make_log_line(1, "paid")},
    )
    stream_file_tree(
        warehouse, "log", root, Schedule(str(tmp_path / "fresh"))
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "start_time", "level") == [
        (timestamp_at(), "free"),
        (timestamp_at(milliseconds=1), "paid"),
    ]
    assert [warehouse.read(spec).count() for spec in (TIME, USERS, QUARANTINE)] == [
        2,
        1,
        1,
    ]


def test_loads_new_file_with_old_modification_time(warehouse, tmp_path, schedule):
    root = write_files(tmp_path / "songs", {"1.json": '{"song_id": "S1"}'})
    stream_file_tree(warehouse, "song", root, schedule).awaitTermination()
    write_files(tmp_path / "songs", {"2.json": '{"song_id": "S2"}'})
    os.utime(f"{root}/2.json", (10**9, 10**9))
    stream_file_tree(warehouse, "song", root, schedule).awaitTermination()
    assert warehouse.read(SONGS).count() == 2


def test_loads_new_files_exactly_once_regardless_of_name(warehouse, tmp_path, schedule):
    root = write_files(tmp_path / "songs", {"first.json": '{"song_id": "first"}'})
    stream_file_tree(warehouse, "song", root, schedule).awaitTermination()
    new_files = {name: json.dumps({"song_id": name}) for name in EDGE_CASE_FILE_NAMES}
    write_files(
        tmp_path / "songs",
        new_files | {"empty.json": "", "first.json": '{"song_id": "changed"}'},
    )
    stream_file_tree(warehouse, "song", root, schedule).awaitTermination()
    assert {row.song_id for row in warehouse.read(SONGS).collect()} == {
        "first",
        *EDGE_CASE_FILE_NAMES,
    }


@pytest.mark.parametrize(
    "view", ["current_levels", "hourly_plays", "stretches", "play_matches"]
)
def test_incremental_batch_does_not_read_or_rewrite_history(
    spark, warehouse, events, tmp_path, schedule, view
):
    song_source = StreamSource(spark, tmp_path, "song_records")
    start_query = {
        "current_levels": partial(
            levels.follow_levels, warehouse, events.stream, schedule
        ),
        "hourly_plays": partial(
            counts.follow_hourly_plays, warehouse, events.stream, schedule
        ),
        "stretches": partial(
            stretches.follow_stretches, warehouse, events.stream, schedule
        ),
        "play_matches": partial(
            matches.follow_matches,
            warehouse,
            events.stream,
            song_source.stream,
            schedule,
        ),
    }[view]

    def ingest_batch(days):
        events.land(
            *[
                make_play_event(
                    day * DAY, str(day), level="free", song="T", length=1.0, line_no=day
                )
                for day in days
            ]
        )
        song_source.land({"song_id": f"S{len(days)}", "title": "T", "duration": 1.0})
        start_query().awaitTermination()

    ingest_batch(range(1, 58, 3))
    existing_files = {
        path: path.read_bytes()
        for path in Path(urlparse(warehouse.location).path).rglob("*.parquet")
    }
    # Deliberately corrupt the existing files so the next batch fails if it reads any of them.
    for path in existing_files:
        path.write_bytes(b"spoilt")
    ingest_batch([70])
    for path, content in existing_files.items():
        assert path.read_bytes() == b"spoilt"
        path.write_bytes(content)
    assert (
        existing_files
        and len(spark.table(f"{warehouse.database}.{view}").collect()) == 20
    )


def test_compaction_removes_superseded_levels(warehouse, events, schedule):
    for offset_millis, level in enumerate(["free", "free", "paid"]):
        events.land(make_play_event(offset_millis, "1", level=level))
        levels.follow_levels(
            warehouse, events.stream, schedule, compact_every=3
        ).awaitTermination()
        assert collect_sorted_rows(
            warehouse.read(levels.CURRENT_LEVELS), "level", "as_of"
        ) == [(level, timestamp_at(milliseconds=offset_millis))]
    assert warehouse.read(levels.LEVEL_CHANGES).count() == 1


def test_late_play_merges_sessions_spanning_multiple_days(warehouse, events, schedule):
    for steps in (set(range(150)) - {48}, [48]):
        events.land(*[make_play_event(step * 30 * MINUTE, "1") for step in steps])
        stretches.follow_stretches(
            warehouse, events.stream, schedule
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(stretches.LISTENING_SESSIONS)) == [
        (1, timestamp_at(), timestamp_at(minutes=149 * 30), 150)
    ]


def test_late_event_does_not_overwrite_newer_level(warehouse, events, tmp_path):
    query = levels.follow_levels(
        warehouse, events.stream, Schedule(str(tmp_path / "c"), "0 seconds")
    )
    try:
        events.land(
            make_play_event(9, "1", level="free", file_path="b"),
            make_play_event(9, "2", level="free", file_path="b"),
        )
        query.processAllAvailable()
        events.land(
            make_play_event(3, "1", level="paid"), make_play_event(9, "2", level="paid")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(levels.CURRENT_LEVELS)) == [
        (1, "free", timestamp_at(milliseconds=9), timestamp_at(milliseconds=3), True),
        (2, "paid", timestamp_at(milliseconds=9), timestamp_at(milliseconds=9), True),
    ]


def test_hourly_counts_are_exact_after_failure_between_writes(
    warehouse, events, schedule
):
    def start_query():
        return counts.follow_hourly_plays(warehouse, events.stream, schedule)

    events.land(make_play_event(0, "1"), make_play_event(60 * MINUTE, "0"))
    start_query().awaitTermination()
    events.land(
        make_play_event(0, "01"),
        make_play_event(1, "1"),
        make_play_event(60 * MINUTE - 1, "2"),
    )
    fail_and_resume(start_query, counts.HOURLY_PLAYS_SEEN.name, after_writing=True)
    assert collect_sorted_rows(warehouse.read(counts.HOURLY_PLAYS)) == [
        (timestamp_at(), 3, 2),
        (timestamp_at(hours=1), 1, 1),
    ]


@pytest.mark.parametrize("after_writing", [False, True])
def test_late_play_merges_sessions_exactly_once(
    warehouse, events, schedule, after_writing
):
    def start_query():
        return stretches.follow_stretches(warehouse, events.stream, schedule)

    events.land(
        make_play_event(0, "1"),
        make_play_event(60 * MINUTE, "1"),
        make_play_event(0, "2"),
        make_play_event(30 * MINUTE + 1, "2"),
    )
    start_query().awaitTermination()
    assert warehouse.read(stretches.LISTENING_SESSIONS).count() == 4
    events.land(make_play_event(30 * MINUTE, "1"), make_play_event(0, "1"))
    fail_and_resume(
        start_query, stretches.LISTENING_SESSION_PLAYS_SEEN.name, after_writing
    )
    after_session_timeout = timestamp_at(minutes=30, milliseconds=1)
    assert collect_sorted_rows(warehouse.read(stretches.LISTENING_SESSIONS)) == [
        (1, timestamp_at(), timestamp_at(hours=1), 3),
        (2, timestamp_at(), timestamp_at(), 1),
        (2, after_session_timeout, after_session_timeout, 1),
    ]


def test_artist_entering_top_k_has_full_play_count(
    spark, warehouse, tmp_path, schedule
):
    play_source = StreamSource(spark, tmp_path, "stored_plays")
    artists_df = table(spark, "stored_artists", [])

    def start_query():
        return counts.follow_trending_artists(
            warehouse, play_source.stream, artists_df, schedule, days=2, k=1
        )

    play_source.land(
        *[{"start_time": timestamp_at(), "artist_id": artist_id} for artist_id in "AAB"]
    )
    start_query().awaitTermination()
    play_source.land(*[{"start_time": timestamp_at(days=1), "artist_id": "B"}] * 2)
    fail_and_resume(start_query, "trending_artists__next", after_writing=True)
    assert collect_sorted_rows(
        warehouse.read(counts.TRENDING_ARTISTS), "window_start", "artist_id", "n_plays"
    ) == [
        (timestamp_at(days=-1).date(), "A", 2),
        (timestamp_at().date(), "B", 3),
        (timestamp_at(days=1).date(), "B", 2),
    ]


def test_existing_match_is_updated_when_better_candidate_arrives(
    spark, warehouse, events, tmp_path, schedule
):
    song_source = StreamSource(spark, tmp_path, "song_records")

    def ingest_and_get_matches(*song_ids):
        song_source.land(
            *[
                {"song_id": song_id, "title": "T", "duration": 1.0}
                for song_id in song_ids
            ]
        )
        matches.follow_matches(
            warehouse, events.stream, song_source.stream, schedule, 3
        ).awaitTermination()
        return [
            row[1]
            for row in collect_sorted_rows(
                warehouse.read(matches.PLAY_MATCHES), "line_no", "song_id"
            )
        ]

    events.land(
        make_play_event(0, "1", song="T", length=1.0),
        make_play_event(0, "1", song="T", length=2.0),
    )
    assert ingest_and_get_matches("") == [None, None]
    assert ingest_and_get_matches("S2") == ["S2", None]
    assert ingest_and_get_matches("S1") == ["S1", None]
    events.land(make_play_event(0, "1", song="T", length=1.0, line_no=3))
    assert ingest_and_get_matches("S3") == ["S1", None, "S1"]
