"""Jobs that build the star schema or merge incoming batches into it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.dataset import Dataset
from playmart.operators.keys import flag_new_keys
from playmart.operators.rows import union_labelled
from playmart.plans import loads, repairs, star
from playmart.quality.audits import count_rows_and_nulls
from playmart.reports.wide import with_attributes
from playmart.schemas import LINEAGE_COLUMNS
from playmart.session import run_in_parallel
from playmart.streaming.runner import split_into_batches
from playmart.warehouse.specs import (
    ARTISTS,
    QUARANTINE,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON files into an empty warehouse and return plays with dimension attributes."""
    data = Dataset(spark, data_dir)
    restore_tasks = {
        name: partial(data.restore, name) for name in ("song_lines", "log_lines")
    }
    song_root, log_root = run_in_parallel(spark, restore_tasks).values()
    warehouse = data.sandbox()
    loads.run_etl(warehouse, song_root, log_root, star.BULK)
    attributes = ["title", "artist_name", "user_level", "week", "weekday"]
    return with_attributes(warehouse.read(SONGPLAYS), warehouse.read, attributes)


def run_etl_row_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse in row mode, which also joins on artist name and updates user levels."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    loads.load_catalog(warehouse, data.records, star.ROW)
    loads.load_events(warehouse, data.events, star.ROW)
    attributes = ["title", "artist_name", "first_name", "user_level"]
    return with_attributes(warehouse.read(SONGPLAYS), warehouse.read, attributes)


def resume_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted between table writes, rerun it, and return counts per table."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    completed_batch, interrupted_batch, _ = split_into_batches(
        data.events, F.col("file_path"), 3
    )
    loads.load_catalog(warehouse, data.records)
    loads.load_events(warehouse, completed_batch)
    loads.load_events(warehouse, interrupted_batch, tables=[TIME, USERS])

    loads.load_catalog(warehouse, data.records)
    loads.load_events(warehouse, data.events)
    counts = {
        spec.name: count_rows_and_nulls(warehouse.read(spec), spec.key)
        for spec in STAR_TABLES
    }
    return union_labelled(counts, "table_name")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog batch into the stored songs and artists; return both with new rows flagged."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox(SONGS, ARTISTS)
    loads.load_catalog(warehouse, data.records)
    songs, artists = (
        flag_new_keys(warehouse.read(spec), data.stored(spec), spec.key)
        .withColumnsRenamed({spec.key[0]: "row_id", "title": "name"})
        .withColumn("table_name", F.lit(spec.name))
        for spec in (SONGS, ARTISTS)
    )
    return songs.unionByName(artists, allowMissingColumns=True).select(
        "table_name", "row_id", "name", *SONGS.names[2:], *ARTISTS.names[2:], "is_new"
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log batch into the stored tables; return all plays with new rows flagged."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox(SONGS, SONGPLAYS, USERS, TIME)
    loads.load_events(warehouse, data.events)
    plays = with_attributes(
        warehouse.read(SONGPLAYS), warehouse.read, ["last_name", "user_level"]
    )
    # The is_new lookup and the time dimension join share one shuffle on start_time.
    plays = flag_new_keys(plays, data.stored(SONGPLAYS), SONGPLAYS.key)
    plays = plays.select(*SONGPLAYS.names, "is_new", "last_name", "user_level")
    return with_attributes(plays, warehouse.read, ["week", "weekday"])


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess repaired lines and return the outcome for every quarantined line."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox(*STAR_TABLES)
    lines = data.table("stored_quarantine")
    warehouse.publish(
        QUARANTINE,
        lines.withColumns(dict.fromkeys(["reason", "bad_field"], F.lit(None))),
    )
    return repairs.reload_quarantine(warehouse, data.table("line_repairs"))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension by cleaning the raw catalog and keeping the first record per song."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    loads.load_catalog(warehouse, data.records, tables=[SONGS])
    return warehouse.read(SONGS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension by cleaning the raw catalog and keeping the first record per artist."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    loads.load_catalog(warehouse, data.records, tables=[ARTISTS])
    return warehouse.read(ARTISTS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per distinct play timestamp, with its calendar fields."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    loads.load_events(warehouse, data.events, tables=[TIME])
    return warehouse.read(TIME)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension from the first play record of each registered user."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    loads.load_events(warehouse, data.events, tables=[USERS])
    return warehouse.read(USERS)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table: one row per timestamp and user, with IDs from the raw catalog."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox()
    warehouse.create_tables([SONGPLAYS])
    enrich_plays = partial(star.finish_plays, songs=star.dim_songs(data.records))
    warehouse.insert_ignore(
        SONGPLAYS,
        star.get_play_candidates(data.events).accepted,
        LINEAGE_COLUMNS,
        enrich_plays,
    )
    return warehouse.read(SONGPLAYS)


def upsert_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the log, updating only ``level``, and return each user with the outcome."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox(USERS)
    loads.load_events(
        warehouse, data.events, star.LoadMode(update_levels=True), tables=[USERS]
    )
    previous_levels = data.stored(USERS).select(
        "user_id", F.struct("level").alias("before")
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before.level").eqNullSafe(F.col("level")), "unchanged")
        .otherwise("updated")
    )
    users = warehouse.read(USERS).join(previous_levels, "user_id", "left")
    return users.select(*USERS.names, outcome.alias("outcome"))
