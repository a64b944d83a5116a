"""Tests for file and database sources. All malformed lines and records here are synthetic."""

import csv
import gzip
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from playmart.quality.deliveries import detect_schema_drift
from playmart.schemas import LOG_SCHEMA
from playmart.scratch import ScratchDir
from playmart.sources import monthly, pipe_csv
from playmart.sources.archive import restore_tree
from playmart.sources.files import (
    count_records,
    list_tree,
    add_line_numbers,
    read_lines,
)
from playmart.sources.json_lines import (
    JSON_FILES,
    read_json_tree,
    stage_delivery,
    transform_tree,
)
from playmart.warehouse.specs import TableSpec
from tests.support import (
    EDGE_CASE_FILE_NAMES,
    timestamp_at,
    normalize_rows,
    collect_sorted_rows,
    table,
    write_files,
)

VALID_LINES = {
    '{"ts": 1, "length": 2, "userId": 39}': (1, 2.0, "39"),
    ' {"userId": "a\\/\\u00e9}x", "length": -1.5e2}\r': (None, -150.0, "a/é}x"),
    '{"ts": null, "userId": "", "TS": "other", "more": {"ts": "x"}}': (None, None, ""),
    '{"ts": "first", "ts": 3, "userId": true}': (3, None, "true"),
    '{"ts": 9223372036854775807, "userId": [1,{"a":2}]}': (
        2**63 - 1,
        None,
        '[1,{"a":2}]',
    ),
    '{"_corrupt_record": "x", "ts": 4}': (4, None, None),
    '{"userId": 1.50}': (None, None, "1.5"),
    '{"userId": 1e3}': (None, None, "1000.0"),
    "{}": (None, None, None),
}
NON_OBJECT_LINES = (
    [
        '{"ts": 1',
        '{"ts": "x", ',
        '"ts": 1}',
        "42",
        "null",
        '"text"',
        "words",
        "[]",
        '[{"ts": 1}]',
    ]
    + [
        '{"ts": 1} x',
        '{"ts": 1}{}',
        '{"ts": 1},{}',
        '{"ts": 1}]',
        '{"ts": 1}}',
        '{"ts": 1,}',
    ]
    + [
        "{'ts': 1}",
        "{ts: 1}",
        '{"length": NaN}',
        '{"ts": 01}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
    ]
)
TYPE_MISMATCH_LINES = {
    '{"ts": "1"}': "ts",
    '{"ts": ""}': "ts",
    '{"ts": 1.0}': "ts",
    '{"ts": 1e3}': "ts",
    '{"ts": 9223372036854775808}': "ts",
    '{"ts": 1, "ts": "last"}': "ts",
    '{"length": 1, "length": "last"}': "length",
    '{"length": "NaN"}': "length",
    '{"status": 2147483648}': "status",
    '{"ts": true, "sessionId": {}, "registration": [1.5]}': "registration",
}

NOTES = TableSpec("notes", {"at": "timestamp_ntz", "n": "bigint", "text": "string"})
EDGE_CASE_TEXTS = [
    " pad ",
    'a "b"',
    '"',
    "a|b",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\\",
    '\\"',
    "NULL",
    "#",
    "😀",
]


def test_classifies_lines_as_blank_valid_or_invalid(spark, tmp_path):
    lines = ["", " \t\r", *VALID_LINES, *NON_OBJECT_LINES, *TYPE_MISMATCH_LINES]
    root = write_files(tmp_path, {"a.json": "\n".join(lines)})
    delivery = stage_delivery(
        list_tree(root, JSON_FILES, ScratchDir(spark)), LOG_SCHEMA, ScratchDir(spark)
    )
    valid_records = {
        lines[r.line_no - 1]: (r.ts, r.length, r.userid)
        for r in delivery.records.collect()
    }
    assert valid_records == VALID_LINES
    assert collect_sorted_rows(
        delivery.bad_lines, "line_no", "body", "reason", "bad_field"
    ) == sorted(
        [(lines.index(line) + 1, line, "not_object", None) for line in NON_OBJECT_LINES]
        + [
            (lines.index(line) + 1, line, "wrong_type", name)
            for line, name in TYPE_MISMATCH_LINES.items()
        ]
    )


def test_recursive_listing_finds_only_json_files(spark, tmp_path):
    json_files = {
        "a.json": "{}\n\nbad",
        "x=1/b +%41é/c.json": "{}",
        "d.json/e.json": " \n",
    }
    ignored_files = dict.fromkeys(["f.JSON", "g.json.tmp", "d.json/h.txt"], "{}")
    root = write_files(tmp_path / "a root", json_files | ignored_files)
    assert collect_sorted_rows(
        count_records(list_tree(root + "/", JSON_FILES, ScratchDir(spark)))
    ) == [
        ("a.json", 2, 3),
        ("d.json/e.json", 0, 3),
        ("x=1/b +%41é/c.json", 1, 3),
    ]


@pytest.mark.parametrize("folders_per_task", [1, 1000])
def test_listing_includes_edge_case_file_names(spark, tmp_path, folders_per_task):
    root = write_files(
        tmp_path, dict.fromkeys(EDGE_CASE_FILE_NAMES, "{}") | {"empty.json": ""}
    )
    (tmp_path / "circle").symlink_to(tmp_path)
    counts_df = count_records(
        list_tree(f"file://{root}", JSON_FILES, ScratchDir(spark), folders_per_task)
    )
    n_files = len(EDGE_CASE_FILE_NAMES) + 1
    assert collect_sorted_rows(counts_df) == sorted(
        [
            ("empty.json", 0, n_files),
            *((name, 1, n_files) for name in EDGE_CASE_FILE_NAMES),
        ]
    )
    assert collect_sorted_rows(
        read_json_tree(spark, f"{root}/_b.json", LOG_SCHEMA), "file_path"
    ) == [("_b.json",)]


def test_read_error_reports_unreadable_path(spark, tmp_path):
    (tmp_path / "broken.json").symlink_to(tmp_path / "gone")
    with pytest.raises(PySparkException, match="Cannot read .*broken.json"):
        read_json_tree(spark, str(tmp_path), LOG_SCHEMA).count()
    with pytest.raises(PySparkException, match="No such file.*gone"):
        read_json_tree(spark, str(tmp_path / "gone"), LOG_SCHEMA)


def test_strict_mode_reports_file_with_invalid_line(spark, tmp_path):
    root = write_files(tmp_path, {"good.json": "{}\n\n"})
    assert read_json_tree(spark, root, LOG_SCHEMA, strict=True).count() == 1
    write_files(tmp_path, {"deep/broken.json": '{"ts": "soon"}'})
    with pytest.raises(PySparkException, match="wrong_type.*deep/broken.json"):
        read_json_tree(spark, root, LOG_SCHEMA, strict=True).count()


def test_reads_json_with_custom_flat_schema(spark, tmp_path):
    root = write_files(
        tmp_path, {"a.json": '{"isOn": true, "tags": ["x"]}\n{"isOn": 5}'}
    )
    schema = StructType.fromDDL("isOn boolean, tags array<string>")
    assert read_json_tree(spark, root, schema).select("ison", "tags").collect() == [
        (True, ["x"])
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure, max_broadcast_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"big.json": 3000, "small.json": 3, "tiny.json": 1}
    files = {
        name: "".join(f"{n}\n" for n in range(1, n_lines + 1))
        for name, n_lines in line_counts.items()
    }
    listing = list_tree(write_files(tmp_path, files), JSON_FILES, ScratchDir(spark))
    lines_df = listing.lines()
    assert lines_df.select("split").distinct().count() > 5
    numbered_df = add_line_numbers(lines_df, ScratchDir(spark), max_broadcast_bytes)
    assert listing.n_files == 3
    assert numbered_df.filter("body = line_no").count() == sum(line_counts.values())


def test_identity_transform_preserves_records(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"a.json": '{"ts": 1}\n{"ts": 1}', "b/c.json": "bad"}
    )
    with pytest.raises(PySparkException, match="b/c.json"):
        transform_tree(
            spark, root, LOG_SCHEMA, lambda df: df, str(tmp_path / "out"), strict=True
        )
    report = transform_tree(
        spark, root, LOG_SCHEMA, lambda df: df, str(tmp_path / "out")
    )
    assert report.n_files == 2 and collect_sorted_rows(
        report.bad_lines, "file_path", "body"
    ) == [("b/c.json", "bad")]
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        read_json_tree(spark, root, LOG_SCHEMA)
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    bodies = [
        '{"a": 1, "a": "1", "b": {"c": 1, "c": 2}}',
        '{"b": "true", "\\u0063": []}',
        '{"a": 1}x',
    ]
    lines_df = table(spark, "log_lines", [{"body": body} for body in bodies])
    assert collect_sorted_rows(
        detect_schema_drift(lines_df, StructType.fromDDL("a int")),
        "field",
        "kind",
        "is_declared",
    ) == [
        ("a", "absent", True),
        ("a", "string", True),
        ("b", "object", False),
        ("b", "string", False),
        ("c", "array", False),
    ]


def test_archive_restore_is_idempotent(spark, tmp_path):
    rows = [("a/b.json", 2, "é"), ("a/b.json", 1, ""), ("c.gz", 1, "plain")]
    archive_df = spark.createDataFrame(
        rows, "file_path string, line_no long, body string"
    )
    for _ in range(2):
        restore_tree(archive_df, str(tmp_path))
    files = {
        str(p.relative_to(tmp_path)): p.read_text()
        for p in tmp_path.rglob("*")
        if p.is_file()
    }
    assert files == {"a/b.json": "\né\n", "c.gz": "plain\n"}


def test_large_file_is_restored_in_parts_and_read_as_single_file(spark, tmp_path):
    archive_df = spark.range(1, 121).selectExpr(
        "'_a.json' AS file_path", "id AS line_no", "string(id) AS body"
    )
    tree = restore_tree(archive_df, str(tmp_path), lines_per_part=10)
    assert len(list(tmp_path.iterdir())) == 12
    listing = list_tree(tree, JSON_FILES, ScratchDir(spark))
    lines_df = add_line_numbers(listing.lines(), ScratchDir(spark))
    assert listing.n_files == 1 and collect_sorted_rows(
        lines_df, *archive_df.columns
    ) == collect_sorted_rows(archive_df)


def test_archived_paths_round_trip_without_escaping_root(spark, tmp_path):
    paths = [
        "../out",
        "/absolute",
        "_tmp/.hidden",
        "a//b/",
        "12:00",
        "50%",
        "%%5F",
        "[x]*?#",
        "é \n\\",
    ]
    archive_df = spark.createDataFrame(
        [(path, "x") for path in paths], "file_path string, body string"
    )
    tree = restore_tree(archive_df, str(tmp_path / "root"))
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    lines_df = read_lines(spark, tree, "*")
    assert sorted(line.file_path for line in lines_df.collect()) == sorted(paths)


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    rows = [
        (timestamp_at(microseconds=n), n, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(datetime.min, -(2**63), None), (datetime(2019, 3, 10, 2, 30), None, None)]
    export_dir = tmp_path / "export"
    pipe_csv.write_export(
        spark.createDataFrame([*rows, (None, 0, "")], NOTES.ddl), str(export_dir), 1
    )
    assert collect_sorted_rows(
        pipe_csv.read_export(spark, str(export_dir), NOTES)
    ) == normalize_rows([*rows, (None, 0, None)])
    assert all(
        path.read_text().startswith("at|n|text\n") for path in export_dir.glob("*.csv")
    )
    staged = pipe_csv.read_staged(str(export_dir), NOTES, ScratchDir(spark))
    assert collect_sorted_rows(staged.rows, *NOTES.names) == normalize_rows(
        [*rows, (None, 0, None)]
    )


@pytest.mark.parametrize("split_bytes", ["7", "64", "1m"])
def test_staged_load_is_atomic_per_file(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    valid_csv = '\n\r\n"any\nheader"\r\n2019-01-01 00:00:00.5|+1|"a|""b""\n\n""\r\nc"\r\n\n""|"-2"|""\n|| NULL'
    valid_csv += '\n||The "Big" Apple\n||"a"b'
    invalid_by_reason = {
        "unclosed_quote": ['||"open', '||"a"\n||"b\n||c'],
        "field_count": ["|", "|||", " ", '||a|"b"c'],
        "wrong_type: n": ["|1.0|", "| 1|", "|9223372036854775808|", "|١|"],
        "wrong_type: at": [
            "2019-02-30 00:00:00||",
            "2019-01-01T00:00:00||",
            "2019-01-01||",
        ]
        + [
            "2019-01-01 24:00:00||",
            "2019-01-01 00:00:00.1234567||",
            "0000-01-01 00:00:00||",
        ],
    }
    rejections = {
        f"{n}.csv": case
        for n, case in enumerate(
            (r, t) for r in invalid_by_reason for t in invalid_by_reason[r]
        )
    }
    files = {
        name: f"header\n|7|fine\n{text}\n" for name, (_, text) in rejections.items()
    }
    root = write_files(
        tmp_path, {**files, "good.csv": valid_csv, "empty.csv": "", "header.csv": "a|b"}
    )
    staged = pipe_csv.read_staged(root, NOTES, ScratchDir(spark), "*.csv")
    assert staged.rows.orderBy("position").select(*NOTES.names).collect() == [
        (timestamp_at(milliseconds=500), 1, 'a|"b"\n\n"\r\nc'),
        (None, -2, None),
        (None, None, " NULL"),
        (None, None, 'The "Big" Apple'),
        (None, None, '"a"b'),
    ]
    assert collect_sorted_rows(staged.refused) == sorted(
        (name, reason, 1) for name, (reason, _) in rejections.items()
    )


@pytest.mark.parametrize("split_bytes", ["101", "1m"])
def test_variable_length_records_parse_identically_from_plain_and_gzip_files(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_TEXTS, k=rng.choice([1, 5, 400]))))
        for n in range(60)
    ]
    csv.writer(buffer, delimiter="|").writerows(
        [["\ufeffheader"], *(("", *row) for row in rows)]
    )
    root = write_files(
        tmp_path, {"_plain.csv": buffer.getvalue(), "misnamed.gz": buffer.getvalue()}
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(buffer.getvalue().encode()))
    staged = pipe_csv.read_staged(root, NOTES, ScratchDir(spark))
    assert (
        staged.rows.orderBy("file_path", "position").select("n", "text").collect()
        == rows * 3
    )


def test_republishing_month_preserves_other_partitions(spark, tmp_path):
    def make_plays(*days):
        return table(
            spark,
            "stored_plays",
            [{"start_time": timestamp_at(days=d), "user_id": 1} for d in days],
        )

    monthly.publish_months(make_plays(-1, 0, 30, 31), str(tmp_path))
    other_month_files = set(tmp_path.glob("*/month=*2/*.parquet"))
    monthly.publish_month(make_plays(-2, 5, 32), str(tmp_path), 2019, 1)
    assert (
        len(other_month_files) == 2
        and set(tmp_path.glob("*/month=*2/*.parquet")) == other_month_files
    )
    published_df = monthly.read_months(spark, str(tmp_path))
    assert collect_sorted_rows(published_df, "start_time") == [
        (timestamp_at(days=d),) for d in (-1, 5, 31)
    ]
