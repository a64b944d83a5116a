"""Tests for copying files into a keyed table. The malformed lines are synthetic test data."""

import json
from collections import defaultdict

import pytest

from playmart.jobs import exchange_sql
from playmart.plans.copying import RejectedFileError, copy_files
from playmart.schemas import SONG_SCHEMA
from playmart.warehouse.specs import SONGS
from tests.support import collect_sorted_rows, write_files

COLUMN_MAPPING = {name: name for name in SONGS.names}


def songs(*song_ids):
    return "".join(json.dumps({"song_id": song_id}) + "\n" for song_id in song_ids)


def copy_one_file_at_a_time(connection):
    stored_ids = {
        song_id
        for (song_id,) in connection.sql("SELECT song_id FROM stored_songs").fetchall()
    }
    errors = defaultdict(list)
    rows = defaultdict(list)
    for tree, path, line_no, *_ in connection.sql(exchange_sql.BAD_LINES).fetchall():
        errors[path] += [("bad_line", line_no)] * (tree == "song")
    for path, *row in (
        connection.sql(exchange_sql.SONG_ROWS_PER_FILE).order("line_no").fetchall()
    ):
        rows[path].append(row)
    for _, path, *_ in sorted(
        connection.sql(exchange_sql.RECORDS_PER_FILE).filter("tree = 'song'").fetchall()
    ):
        file_song_ids = set()
        for line_no, song_id, is_invalid in rows[path]:
            errors[path] += [("invalid_row", line_no)] * is_invalid
            errors[path] += [("key_conflict", line_no)] * (
                song_id in stored_ids or song_id in file_song_ids
            )
            file_song_ids.add(song_id)
        if errors[path]:
            yield path, *min(errors[path]), 0
        else:
            stored_ids |= file_song_ids
            yield path, "loaded", None, len(file_song_ids)


def test_copy_skips_rejected_files_and_is_idempotent(warehouse, tmp_path):
    files = {
        ".a/bad.json": songs("1") + "{",
        "_b.json": songs("1", None, "1", "2"),
        "c.json": songs("3", "2", "&", "&amp;"),
        "d.json": songs("2", "", "x" * 65),
        "e.json": songs("3"),
        "f.json": songs("&", "&amp;"),
        "g.json": "",
    }
    root = write_files(tmp_path, files)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            copy_files(warehouse, SONGS, root, SONG_SCHEMA, COLUMN_MAPPING)
        )
    ] == [
        ("bad_line", 2, 0),
        ("loaded", None, 2),
        ("key_conflict", 2, 0),
        ("invalid_row", 2, 0),
        ("loaded", None, 1),
        ("key_conflict", 2, 0),
        ("loaded", None, 0),
    ]
    assert (
        copy_files(warehouse, SONGS, root, SONG_SCHEMA, COLUMN_MAPPING)
        .filter("n_added > 0")
        .count()
        == 0
    )
    assert collect_sorted_rows(warehouse.read(SONGS), "song_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_long_chain_of_key_conflicts_loads_alternate_files(warehouse, tmp_path):
    root = write_files(
        tmp_path, {f"{n:03}.json": songs(str(n), str(n + 1)) for n in range(200)}
    )
    outcomes = copy_files(
        warehouse, SONGS, root, SONG_SCHEMA, COLUMN_MAPPING, claims_in_turn=151
    )
    assert [row[1] for row in collect_sorted_rows(outcomes)] == [
        "loaded",
        "key_conflict",
    ] * 100


def test_strict_copy_stops_at_first_rejected_file(warehouse, tmp_path):
    root = write_files(
        tmp_path,
        {"a.json": songs("1"), "b.json": songs("2", "1"), "c.json": songs("3")},
    )
    with pytest.raises(RejectedFileError, match="b.json: key_conflict in line 2"):
        copy_files(warehouse, SONGS, root, SONG_SCHEMA, COLUMN_MAPPING, strict=True)
    assert collect_sorted_rows(warehouse.read(SONGS), "song_id") == [("1",)]
