"""Tests for loading the star schema from a small synthetic song catalog and event log."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from playmart import cli
from playmart.jobs import loading
from playmart.operators.rows import MissingColumnError
from playmart.plans import loads, maintenance, repairs, star
from playmart.plans.events import coerce_types
from playmart.reports import charts
from playmart.schemas import LOG_SCHEMA
from playmart.warehouse.specs import (
    ARTISTS,
    QUARANTINE,
    REJECTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    TableSpec,
    rejected_files_spec,
)
from playmart.warehouse.store import Warehouse
from tests.support import (
    timestamp_at,
    get_final_plan,
    make_play_event,
    collect_sorted_rows,
    table,
    write_files,
)

CATALOG = [
    dict(
        zip(
            [
                "song_id",
                "title",
                "duration",
                "artist_id",
                "artist_name",
                "artist_location",
            ],
            row,
        )
    )
    for row in [
        ("SO1", "Alpha", 100.5, "AR1", "Ann", ""),
        ("SO2", "R&B", 200.0, "AR2", "Bo"),
        ("SO3", "Twin", 300.0, "AR1", "Renamed"),
        ("SO4", "Twin", 300.0, "AR2", "Bo"),
        ("SO1", "Later", 1.0, "AR1", "Ann"),
        (None, "Orphan", 2.0, "AR3", "Cy"),
        ("SO5", "&" * 52, 3.0, "AR3", "Cy"),
    ]
]
ALPHA_PLAY_FIELDS = {"song": "Alpha", "length": 100.5, "artist": "Ann", "level": "free"}
TWIN_PLAY_FIELDS = {"song": "Twin", "length": 300.0, "artist": "Bo", "level": "free"}
FIRST_FILE_EVENTS = [
    make_play_event(-1, "1", **ALPHA_PLAY_FIELDS),
    make_play_event(0, "1", **ALPHA_PLAY_FIELDS | {"artist": "Other", "level": "paid"}),
    make_play_event(0, "01", **TWIN_PLAY_FIELDS),
    make_play_event(1, "2", song="R&B", length=200.0, artist="Bo", level="free"),
    make_play_event(2, "0", **TWIN_PLAY_FIELDS),
    make_play_event(3, "", **ALPHA_PLAY_FIELDS),
    make_play_event(4, "3", page="Home"),
]
SECOND_FILE_EVENTS = [
    make_play_event(
        5, "2", **ALPHA_PLAY_FIELDS | {"length": 100.50001, "level": "paid"}
    ),
    make_play_event(6, "2", level="free"),
]


def json_lines(records):
    renamed = [
        {"userId" if k == "userid" else k: v for k, v in row.items()} for row in records
    ]
    return "".join(json.dumps(row) + "\n" for row in renamed)


def snapshot_tables(warehouse, specs=STAR_TABLES):
    return {spec.name: collect_sorted_rows(warehouse.read(spec)) for spec in specs}


@pytest.fixture(scope="module")
def records(spark):
    return table(spark, "song_records", CATALOG)


@pytest.fixture(scope="module")
def events(spark):
    return table(
        spark,
        "log_events",
        FIRST_FILE_EVENTS + [row | {"file_path": "b"} for row in SECOND_FILE_EVENTS],
    )


@pytest.fixture
def roots(tmp_path):
    logs = {
        "a.json": json_lines(FIRST_FILE_EVENTS),
        "b/b.json": '{"cut\n' + json_lines(SECOND_FILE_EVENTS),
    }
    songs = {
        f"x/{index}.json": json.dumps(record) for index, record in enumerate(CATALOG)
    }
    return write_files(tmp_path / "songs", songs), write_files(tmp_path / "logs", logs)


@pytest.mark.parametrize(
    "mode, song_ids",
    [
        (star.BULK, ["SO1", "SO1", None, "SO3", None, None]),
        (star.ROW, ["SO1", None, None, "SO4", None, None]),
        (
            replace(star.BULK, sanitize_probe=True),
            ["SO1", "SO1", "SO2", "SO3", None, None],
        ),
    ],
    ids=["bulk", "row", "sanitized"],
)
def test_song_matching_depends_on_load_mode(records, events, mode, song_ids):
    songs = star.dim_songs(records, mode)
    artists = star.dim_artists(records, mode)
    facts = star.fact_songplays(events, songs, artists, mode)
    assert [row.song_id for row in facts.orderBy("start_time").collect()] == song_ids


def test_row_mode_updates_levels_and_preserves_empty_strings(records, events):
    assert collect_sorted_rows(star.dim_users(events), "user_id", "level") == [
        (1, "free"),
        (2, "free"),
    ]
    assert collect_sorted_rows(
        star.dim_users(events, star.ROW), "user_id", "level"
    ) == [(1, "free"), (2, "paid")]
    assert collect_sorted_rows(star.dim_artists(records))[0] == (
        "AR1",
        "Ann",
        None,
        None,
        None,
    )
    assert collect_sorted_rows(star.dim_artists(records, star.ROW))[0] == (
        "AR1",
        "Ann",
        "",
        None,
        None,
    )


def test_last_day_of_2018_is_in_iso_week_one(events):
    assert collect_sorted_rows(star.dim_time(events))[0] == (
        timestamp_at(milliseconds=-1),
        23,
        31,
        1,
        12,
        2018,
        0,
    )


@pytest.mark.parametrize("mode", star.MODES)
def test_run_etl_reports_counts_and_is_idempotent(warehouse, roots, mode):
    report = loads.run_etl(warehouse, *roots, star.MODES[mode])
    assert report.files_found == {"song": 7, "log": 2}
    expected_counts = {"songs": 4, "artists": 3, "time": 7, "users": 2, "songplays": 6}
    assert report.rows_added == expected_counts | {"rejects": 2, "quarantine": 1}
    assert collect_sorted_rows(warehouse.read(REJECTS).drop("record")) == [
        ("songplays", "a.json", 6, "null_key"),
        ("songs", "x/6.json", 1, "too_long"),
    ]
    before = snapshot_tables(warehouse, [*STAR_TABLES, REJECTS, QUARANTINE])
    assert not any(
        loads.run_etl(warehouse, *roots, star.MODES[mode]).rows_added.values()
    )
    assert snapshot_tables(warehouse, [*STAR_TABLES, REJECTS, QUARANTINE]) == before


def test_strict_load_fails_before_writing(warehouse, roots):
    warehouse.reset()
    with pytest.raises(PySparkException, match="b/b.json"):
        loads.run_etl(warehouse, *roots, strict=True)
    assert not any(snapshot_tables(warehouse).values())


@pytest.mark.parametrize("lost", STAR_TABLES, ids=lambda spec: spec.name)
def test_load_can_be_retried_after_write_failure_on_any_table(
    warehouse, records, events, monkeypatch, lost
):
    def load():
        loads.load_catalog(warehouse, records)
        loads.load_events(warehouse, events)

    def write_or_fail(spec, df):
        if spec == lost:
            raise ConnectionError
        return Warehouse._write(warehouse, spec, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "_write", write_or_fail)
        load()
    load()
    songs = star.dim_songs(records)
    assert snapshot_tables(warehouse) == {
        "songs": collect_sorted_rows(songs),
        "artists": collect_sorted_rows(star.dim_artists(records)),
        "time": collect_sorted_rows(star.dim_time(events)),
        "users": collect_sorted_rows(star.dim_users(events)),
        "songplays": collect_sorted_rows(star.fact_songplays(events, songs)),
    }


def test_late_arriving_catalog_requires_repair_to_backfill_plays(
    warehouse, records, events
):
    loads.load_events(warehouse, events)
    loads.load_catalog(warehouse, records)
    loads.load_events(warehouse, events)
    assert warehouse.read(SONGPLAYS).filter("song_id IS NOT NULL").count() == 0
    songs = warehouse.read(SONGS)
    repaired_counts = [
        maintenance.repair_unmatched_plays(warehouse, events, songs).count()
        for _ in range(2)
    ]
    assert repaired_counts == [3, 0]
    tables = [warehouse.read(spec) for spec in (SONGPLAYS, SONGS, ARTISTS, TIME)]
    assert charts.top_songs(*tables, 2019).collect() == [
        (1, None, None, 3),
        (2, "Ann", "Alpha", 1),
        (3, "Ann", "Twin", 1),
    ]
    assert charts.top_songs(*tables, 2019, 1, matched_only=True).collect() == [
        (1, "Ann", "Alpha", 1)
    ]


def test_load_json_rejects_field_missing_from_schema(warehouse, roots):
    target = TableSpec("agents", {"agent": "string"})
    with pytest.raises(MissingColumnError):
        loads.load_json(warehouse, target, roots[1], LOG_SCHEMA, {"useragent": "agent"})


def test_load_json_quarantines_malformed_lines_or_fails_in_strict_mode(
    warehouse, roots
):
    target = TableSpec("moments", {"ts": "bigint"})
    with pytest.raises(PySparkException, match="b/b.json"):
        loads.load_json(
            warehouse, target, roots[1], LOG_SCHEMA, {"ts": "ts"}, strict=True
        )
    assert warehouse.read(target).count() == 0
    report = loads.load_json(warehouse, target, roots[1], LOG_SCHEMA, {"ts": "ts"})
    assert report.rows_added == {"moments": 9, "quarantine": 1}
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "tree", "body") == [
        ("moments", '{"cut')
    ]


def test_batches_with_same_file_path_each_record_their_bad_lines(warehouse, tmp_path):
    def load_batch(n):
        logs = write_files(
            tmp_path / f"logs{n}",
            {"x.json": f"cut {n}\n" + json_lines([make_play_event(n, "")])},
        )
        rows_added = loads.run_etl(
            warehouse, write_files(tmp_path / "songs", {}), logs
        ).rows_added
        return rows_added["quarantine"], rows_added["rejects"]

    assert [load_batch(n) for n in (1, 2, 1)] == [(1, 1), (1, 1), (0, 0)]


def test_repaired_line_is_loaded_once_and_removed_from_quarantine(
    spark, warehouse, roots, monkeypatch
):
    loads.run_etl(warehouse, *roots)
    quarantine_id = warehouse.read(QUARANTINE).first().quarantine_id
    repaired_line = json_lines([make_play_event(9, "7", **ALPHA_PLAY_FIELDS)])
    repair_candidates = spark.createDataFrame(
        [(1, quarantine_id, "{"), (2, quarantine_id, repaired_line)],
        "repair_id bigint, quarantine_id bigint, body string",
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse, "replace", None)
        repairs.reload_quarantine(warehouse, repair_candidates)
    assert warehouse.read(QUARANTINE).count() == 1
    assert collect_sorted_rows(
        repairs.reload_quarantine(warehouse, repair_candidates), "repair_id", "outcome"
    ) == [(2, "released")]
    assert collect_sorted_rows(
        warehouse.read(SONGPLAYS).filter("user_id = 7"), "song_id"
    ) == [("SO1",)]
    before = snapshot_tables(warehouse, [*STAR_TABLES, REJECTS, QUARANTINE])
    assert repairs.reload_quarantine(warehouse, repair_candidates).count() == 0
    assert snapshot_tables(warehouse, [*STAR_TABLES, REJECTS, QUARANTINE]) == before


def test_bulk_load_records_rejection_reason_per_file(warehouse, tmp_path):
    target = TableSpec("pairs", {"a": "int", "b": "string"}, key=("a",))
    root = write_files(
        tmp_path, {"fine": "a|b\n1|x", "open": 'a|b\n2|"x', "typed": "a|b\n3|x\nx|x\n4"}
    )
    assert loads.load_staged_files(warehouse, target, root).rows_added == 1
    assert collect_sorted_rows(warehouse.read(rejected_files_spec(target))) == [
        ("open", "unclosed_quote", 1),
        ("typed", "wrong_type: a", 2),
    ]


@pytest.mark.parametrize(
    "name, value", [("userid", "x"), ("ts", 2**62), ("registration", 1e300)]
)
def test_strict_coercion_error_reports_column_file_and_line(spark, events, name, value):
    assert coerce_types(events, strict=True).count() == events.count()
    with pytest.raises(PySparkException, match=f"{name} in file a, line 1"):
        coerce_types(table(spark, "log_events", [{name: value}]), strict=True).count()


def test_cli_end_to_end(spark, warehouse, roots, tmp_path, capsys):
    def run_cli(*args):
        cli.main(
            [*args, "--database", warehouse.database, "--location", warehouse.location],
            spark,
        )
        return capsys.readouterr().out

    run_cli("reset")
    report = json.loads(run_cli("load", "--songs", roots[0], "--logs", roots[1]))
    assert report["rows_added"]["songplays"] == 6
    run_cli("compact", "songplays")
    assert "Alpha" in run_cli("top-songs", "--year", "2018")
    run_cli("export-csv", "songplays", str(tmp_path / "export"))
    run_cli("reset")
    report = json.loads(run_cli("import-csv", "songplays", str(tmp_path / "export")))
    assert report == {"rows_added": 6, "files_refused": 0}
    run_cli("follow", "song", roots[0], "--checkpoint", str(tmp_path / "progress"))
    assert warehouse.read(SONGS).count() == 4


def test_cli_runs_job_by_name(spark, data_root, tmp_path):
    cli.main(
        [
            "job",
            "top_songs",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


@pytest.mark.parametrize("dataset", ["awkward"], indirect=True)
def test_merged_plays_get_flag_and_calendar_fields_in_one_shuffle(
    spark, dataset, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Expect two shuffles of the plays (by user and by time) and one per dimension.
    assert (
        get_final_plan(loading.load_events(spark, dataset)).count(
            "Exchange hashpartitioning"
        )
        == 4
    )
