"""Tests for warehouse table definitions, constraints and write operations."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.jobs import tables
from playmart.operators.graphs import connected_components, pagerank
from playmart.operators.rows import MissingColumnError
from playmart.plans import maintenance
from playmart.scratch import ScratchDir, get_checkpoint_root
from playmart.warehouse import store
from playmart.warehouse.constraints import ConstraintError
from playmart.warehouse.specs import STAR_TABLES, ByMonth, TableSpec
from playmart.warehouse.store import Warehouse
from tests.support import timestamp_at, get_final_plan, collect_sorted_rows

ITEMS = TableSpec(
    "items", {"id": "int", "name": "string", "note": "string"}, ("id",), {"name": 3}
)
TICKS = TableSpec(
    "ticks", {"at": "timestamp_ntz", "n": "int"}, ("at",), partitioning=ByMonth("at")
)


@pytest.fixture
def items(spark, warehouse):
    """Seed the items table with one row and return a batch factory."""
    warehouse.create_tables([ITEMS])
    warehouse.append(ITEMS, spark.createDataFrame([(1, "one", None)], ITEMS.ddl))
    return lambda *rows, ddl=ITEMS.ddl: spark.createDataFrame(list(rows), ddl)


@pytest.fixture
def ticks(spark, warehouse):
    """Seed the ticks table with one row each in January and February and return a batch factory."""

    def make_batch(*rows):
        return spark.createDataFrame(
            [(timestamp_at(days=day), n) for day, n in rows], TICKS.ddl
        )

    warehouse.create_tables([TICKS])
    warehouse.append(TICKS, make_batch((0, 1), (40, 2)))
    return make_batch


def inject_failure(df, col_name):
    return df.withColumn(
        col_name, F.when(F.col(col_name).isNotNull(), F.raise_error("lost")).cast("int")
    )


def test_reset_creates_empty_tables_with_expected_schema(spark, warehouse, data_root):
    column_metadata = collect_sorted_rows(
        tables.reset_warehouse(spark, str(data_root / "sf0.001"))
    )
    assert len(column_metadata) == 30 and {row[-1] for row in column_metadata} == {0}
    assert (
        "songplays",
        1,
        "start_time",
        "timestamp_ntz",
        None,
        True,
        0,
    ) in column_metadata
    assert ("users", 4, "gender", "string", 1, False, 0) in column_metadata
    assert sum(row[5] for row in column_metadata) == 6
    for _ in range(2):
        warehouse.reset()
        assert collect_sorted_rows(warehouse.describe()) == column_metadata
    assert spark.sql(f"SELECT hour FROM {warehouse.database}.time").count() == 0


def test_reset_preserves_other_tables_unless_database_is_recreated(
    spark, warehouse, items
):
    warehouse.reset()
    assert warehouse.read(ITEMS).count() == 1
    unrelated_file = Path(urlparse(warehouse.location).path) / "input.json"
    unrelated_file.write_text("{}")
    warehouse.reset(recreate_database=True)
    assert unrelated_file.exists()
    table_names = {table.name for table in spark.catalog.listTables(warehouse.database)}
    assert table_names == {spec.name for spec in STAR_TABLES}


def test_insert_ignore_inserts_only_new_keys(warehouse, items):
    batch_df = items(
        (1, "new", "b"), (2, "two", "b"), (2, "2nd", "c"), (None, "no", "a")
    )
    assert [warehouse.insert_ignore(ITEMS, batch_df, ["note"]) for _ in range(2)] == [
        1,
        0,
    ]
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [
        (1, "one", None),
        (2, "two", "b"),
    ]


def test_keys_are_cast_to_target_type_before_comparison(warehouse, items):
    batch_df = items(
        *[("x", "x", key) for key in ("01", "2", "02")],
        ddl="note string, name string, id string",
    )
    assert warehouse.insert_ignore(ITEMS, batch_df) == 1


def test_failed_insert_reports_all_violations_and_writes_nothing(warehouse, items):
    batch_df = items(
        ("1", "ok", "a"),
        (None, "long", "b"),
        ("2", "😀😀😀", "c"),
        ("02", "ok", "d"),
        ("x", "ok", "e"),
        ddl="id string, name string, note string",
    )
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.insert(ITEMS, batch_df, ["note"])
    assert collect_sorted_rows(exc_info.value.violations) == [
        ("a", "id", "stored_key", 1),
        ("b", "id", "null_key", None),
        ("b", "name", "too_long", 4),
        ("d", "id", "repeated_key", 2),
        ("e", "id", "wrong_type", 1),
    ]
    assert warehouse.read(ITEMS).count() == 1
    assert warehouse.insert(ITEMS, batch_df.filter("note = 'c'")) == 1


def test_insert_rejects_identical_rows_as_duplicate_keys(warehouse, items):
    with pytest.raises(ConstraintError):
        warehouse.insert(ITEMS, items((2, "a", None), (2, "a", None)))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "row, rule",
    [
        ((None, "a", ""), "null_key"),
        ((2.0, "abc ", ""), "too_long"),
        ((2.5, "a", ""), "wrong_type"),
        ((3e9, "a", ""), "wrong_type"),
    ],
)
def test_append_rejects_invalid_values_instead_of_truncating(
    warehouse, items, configure, ansi, row, rule
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match=rule):
        warehouse.append(
            ITEMS,
            items((5.0, "ok", ""), row, ddl="id double, name string, note string"),
        )
    assert warehouse.read(ITEMS).count() == 1


@pytest.mark.parametrize("write", ["append", "insert", "insert_ignore", "upsert"])
def test_writes_reject_batch_with_missing_column(warehouse, items, write):
    with pytest.raises(MissingColumnError):
        getattr(warehouse, write)(ITEMS, items((2, "a", None)).drop("note"))


@pytest.mark.parametrize(
    "write",
    [
        Warehouse.append,
        Warehouse.publish,
        Warehouse.replace,
        Warehouse.replace_partitions,
        maintenance.truncate_and_reload,
    ],
)
def test_writes_reject_duplicate_keys(warehouse, items, write):
    with pytest.raises(PySparkException, match="repeated_key"):
        write(warehouse, ITEMS, items((2, "a", None), (3, "b", None), (2, "c", None)))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [(1, "one", None)]


def test_append_rejects_existing_key(warehouse, items, ticks):
    for spec, batch_df in [
        (ITEMS, items((2, "a", None), (1, "b", None))),
        (TICKS, ticks((39, 0), (40, 0))),
    ]:
        rows_before = collect_sorted_rows(warehouse.read(spec))
        with pytest.raises(PySparkException, match="stored_key"):
            warehouse.append(spec, batch_df)
        assert collect_sorted_rows(warehouse.read(spec)) == rows_before


def test_large_load_writes_files_with_disjoint_key_ranges(
    spark, warehouse, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(store, "LARGE_WRITE_BYTES", 1000)
    warehouse.create_tables([TICKS])
    batch_df = spark.range(5000).selectExpr(
        "TIMESTAMP_NTZ '2019-01-01' + id * INTERVAL 10 MINUTES AS at", "0 AS n"
    )
    assert warehouse.insert_ignore(TICKS, batch_df) == 5000
    grouped_by_file = (
        warehouse.read(TICKS)
        .select("at", F.input_file_name().alias("file"))
        .groupBy("file")
    )
    key_ranges = collect_sorted_rows(
        grouped_by_file.agg(F.min("at"), F.max("at")).drop("file")
    )
    assert len(key_ranges) >= 8 and all(
        prev[1] < curr[0] for prev, curr in pairwise(key_ranges)
    )


def test_upsert_overwrites_only_specified_columns_even_with_null(warehouse, items):
    assert (
        warehouse.upsert(ITEMS, items((1, None, "x"), (2, "two", "y")), update=["name"])
        == 1
    )
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [
        (1, None, None),
        (2, "two", "y"),
    ]


@pytest.mark.parametrize("write", ["upsert", "update"])
@pytest.mark.parametrize(
    "row, rule",
    [
        ((1, "b", None), "repeated_key"),
        ((2, "long", None), "too_long"),
        ((None, "b", None), "null_key"),
    ],
)
def test_upsert_and_update_enforce_constraints(warehouse, items, write, row, rule):
    with pytest.raises(PySparkException, match=rule):
        getattr(warehouse, write)(ITEMS, items((1, "a", None), row))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [(1, "one", None)]


def test_failed_rewrite_leaves_table_readable(spark, warehouse, items, ticks):
    with pytest.raises(PySparkException, match="lost"):
        warehouse.upsert(ITEMS, inject_failure(items((2, "a", None)), "id"))
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace_partitions(TICKS, inject_failure(warehouse.read(TICKS), "n"))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [(1, "one", None)]
    assert collect_sorted_rows(warehouse.read(TICKS), "n") == [(1,), (2,)]
    assert len(spark.catalog.listTables(warehouse.database)) == 2


def test_interrupted_table_swap_is_rolled_back(spark, warehouse, items, monkeypatch):
    original_rename = Warehouse._rename

    def fail_before_second_rename(self, spec, to):
        if to == ITEMS:
            raise ConnectionError
        original_rename(self, spec, to)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_rename", fail_before_second_rename)
        warehouse.replace(ITEMS, items((2, "two", None)))
    warehouse.create_tables([ITEMS])
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == [(1,)]
    warehouse.replace(ITEMS, items((2, "two", None)))
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == [(2,)]
    assert len(spark.catalog.listTables(warehouse.database)) == 1


def test_upsert_and_update_rewrite_only_affected_partitions(warehouse, ticks):
    def list_january_files():
        return collect_sorted_rows(
            warehouse.read(TICKS).filter("n = 1").select(F.input_file_name())
        )

    files_before = list_january_files()
    warehouse.update(TICKS, ticks((40, 3), (41, 9)))
    warehouse.upsert(TICKS, ticks((42, 4), (70, 5)))
    warehouse.update(TICKS, ticks())
    assert collect_sorted_rows(warehouse.read(TICKS), "n") == [(1,), (3,), (4,), (5,)]
    assert list_january_files() == files_before


def test_existing_key_lookup_prunes_unaffected_partitions(warehouse, ticks, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    new_rows_df = warehouse.new_rows(TICKS, ticks((40, 7), (41, 8)))
    assert collect_sorted_rows(new_rows_df, "n") == [(8,)]
    assert "year_month=201902" in get_final_plan(
        new_rows_df
    ) and "201901" not in get_final_plan(new_rows_df)


def test_reload_does_not_truncate_when_validation_fails(spark, warehouse, items):
    with pytest.raises(PySparkException, match="too_long"):
        maintenance.truncate_and_reload(warehouse, ITEMS, items((2, "long", None)))
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == [(1,)]
    maintenance.truncate_and_reload(warehouse, ITEMS, items((2, "two", None)))
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == [(2,)]
    assert len(spark.catalog.listTables(warehouse.database)) == 1


def test_reload_preserves_existing_table_on_clone_name_collision(warehouse, items):
    conflicting_spec = warehouse.clone_empty(ITEMS, "items_new")
    warehouse.append(conflicting_spec, items((9, "own", None)))
    with pytest.raises(PySparkException, match="ALREADY_EXISTS"):
        maintenance.truncate_and_reload(warehouse, ITEMS, items((2, "two", None)))
    assert collect_sorted_rows(warehouse.read(conflicting_spec), "id") == [(9,)]


@pytest.mark.parametrize(
    "spec", [TICKS, replace(TICKS, key=())], ids=["keyed", "keyless"]
)
def test_compaction_preserves_rows_and_reduces_file_count(warehouse, ticks, spec):
    for day in (1, 2, 3):
        warehouse.append(spec, ticks((day, day)))
    rows_before = collect_sorted_rows(warehouse.read(spec))
    warehouse.compact(spec)
    assert collect_sorted_rows(warehouse.read(spec)) == rows_before
    assert len(warehouse.read(spec).inputFiles()) == 2


def test_scratch_dir_uses_checkpoint_root_and_cleans_up_only_its_own_files(spark):
    unrelated_df = ScratchDir(spark).save(spark.range(1))
    with ScratchDir(spark) as scratch:
        assert scratch.folder.startswith(get_checkpoint_root(spark))
        assert scratch.save(spark.range(3)).count() == 3
    assert not Path(urlparse(scratch.folder).path).exists()
    assert unrelated_df.count() == 1


def test_graph_algorithms_clean_up_intermediate_checkpoints(spark):
    def list_checkpoints():
        return set(
            Path(urlparse(get_checkpoint_root(spark)).path).glob("playmart-*/rows-*")
        )

    edges_df = spark.range(40).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    checkpoints_before = list_checkpoints()
    results = [connected_components(edges_df), pagerank(edges_df, iterations=11)]
    assert len(list_checkpoints() - checkpoints_before) == 3 and [
        df.count() for df in results
    ] == [41, 41]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
