"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from playmart.jobs import cleaning, reporting
from playmart.jobs.dataset import Dataset
from playmart.operators.rows import sanitize_table
from playmart.plans import star
from playmart.reports import charts
from playmart.schemas import LINEAGE_COLUMNS
from playmart.warehouse.specs import SONGPLAYS, SONGS, STAR_TABLES
from tests.support import get_final_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def data(spark, dataset_folders, configure):
    """Return a dataset with automatic broadcast joins disabled to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Dataset(spark, dataset_folders["sf0.01"])


def get_table_scans(plan, table_name):
    """Return the columns and pushed filters for each scan of a table."""
    pattern = rf"FileScan parquet \[(.*?)\] .*/{table_name}\.parquet.*PushedFilters: \[(.*?)\], ReadSchema"
    return [
        (set(re.findall(r"(\w+)#", columns)), pushed_filters)
        for columns, pushed_filters in re.findall(pattern, plan)
    ]


def test_top_songs_prunes_columns_and_pushes_down_year_filter(spark, data):
    plan = get_final_plan(reporting.top_songs(spark, data.folder))
    [(columns, pushed_filters)] = get_table_scans(plan, "stored_plays")
    assert columns == {"start_time", "song_id", "artist_id"}
    assert "GreaterThanOrEqual(start_time,2019-01-01" in pushed_filters
    assert "TakeOrderedAndProject" in plan and "Broadcast" not in plan


def test_top_songs_prunes_warehouse_partitions_by_year(spark, data):
    chart = charts.top_songs_of_warehouse(data.sandbox(*STAR_TABLES), 2019)
    partition_filters = re.findall(
        r"PartitionFilters: \[[^]]*>= 201901[^]]*<= 201912", get_final_plan(chart)
    )
    assert (
        len(partition_filters) == 2
        and chart.collect() == reporting.top_songs(spark, data.folder).collect()
    )


def test_raw_report_scans_log_once_and_prunes_long_text_columns(spark, data):
    [(columns, pushed_filters)] = get_table_scans(
        get_final_plan(reporting.raw_to_top_songs(spark, data.folder)), "log_events"
    )
    assert columns == {*LINEAGE_COLUMNS, "page", "ts", "userid", "song", "length"}
    assert (
        "EqualTo(page,NextSong)" in pushed_filters
        and "GreaterThanOrEqual(ts," in pushed_filters
    )


def test_each_funnel_stage_pushes_down_page_filter(spark, data):
    scans = get_table_scans(
        get_final_plan(reporting.upgrade_funnel(spark, data.folder)), "log_events"
    )
    assert len(scans) == 4 and all(
        "EqualTo(page," in pushed_filters for _, pushed_filters in scans
    )


def test_next_play_lookup_scans_plays_once(spark, data):
    assert (
        len(
            get_table_scans(
                get_final_plan(reporting.song_skip_rate(spark, data.folder)),
                "stored_plays",
            )
        )
        == 1
    )


def test_dropping_duplicate_and_existing_plays_shuffles_each_side_once(data):
    new_plays = data.sandbox(SONGPLAYS).new_rows(
        SONGPLAYS, star.get_play_candidates(data.events).accepted, LINEAGE_COLUMNS
    )
    plan = get_final_plan(new_plays)
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_min" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda data: sanitize_table(data.events),
        lambda data: star.get_user_candidates(data.events).accepted,
        lambda data: star.dim_songs(data.records),
        lambda data: star.fact_songplays(data.events, data.stored(SONGS)),
        lambda data: cleaning.coerce_log_types(data.spark, data.folder),
    ],
    ids=["sanitize", "users", "songs", "plays", "coerce"],
)
def test_codegen_methods_stay_below_jit_limit(data, configure, capsys, build):
    configure({"spark.sql.adaptive.enabled": "false"})
    build(data).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT
