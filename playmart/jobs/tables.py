"""Jobs that create, load, refresh and repair warehouse tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.dataset import Dataset
from playmart.operators.keys import flag_new_keys
from playmart.operators.rows import clean_values, union_batches
from playmart.plans import loads, maintenance, star
from playmart.schemas import LINEAGE_COLUMNS
from playmart.scratch import ScratchDir
from playmart.warehouse.constraints import ConstraintError
from playmart.warehouse.specs import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    TableSpec,
)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and return the schemas of the five empty tables."""
    warehouse = Dataset(spark, data_dir).sandbox(*STAR_TABLES)
    warehouse.reset()
    return warehouse.describe()


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load staged plays, skipping existing keys; return all plays with new rows flagged."""
    dataset = Dataset(spark, data_dir)
    # Staged rows are already transformed, so enforce only the key and load values unchanged.
    target = replace(SONGPLAYS, max_lengths={})
    warehouse = dataset.sandbox(target)
    loads.load_staged_files(warehouse, target, dataset.restore("staged_csv"))
    return flag_new_keys(warehouse.read(target), dataset.stored(target), target.key)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all raw catalog records to a copy of the songs table without key or length constraints."""
    dataset = Dataset(spark, data_dir)
    target = SONGS.unconstrained()
    warehouse = dataset.sandbox(target)
    warehouse.append(target, dataset.records)
    return warehouse.read(target)


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to insert the catalog records into the songs table and return any constraint violations."""
    dataset = Dataset(spark, data_dir)
    batch = clean_values(
        dataset.records.select(*LINEAGE_COLUMNS, *SONGS.names), skip=LINEAGE_COLUMNS
    )
    try:
        dataset.sandbox(SONGS).insert(SONGS, batch, LINEAGE_COLUMNS)
    except ConstraintError as error:
        return error.violations
    return spark.createDataFrame(
        [],
        "file_path string, line_no bigint, column_name string, rule string, value_length int",
    )


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the artists table from the raw catalog and return table statistics for each step."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(ARTISTS)
    scratch = ScratchDir(spark)
    states: list[DataFrame] = []

    def record_state(step: str, spec: TableSpec) -> None:
        table = warehouse.read(spec)
        state = table.agg(
            F.lit(len(states) + 1).alias("step_no"),
            F.lit(step).alias("step"),
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count("location").alias("n_located"),
            F.lit(",".join(table.columns)).alias("column_names"),
        )
        states.append(scratch.save(state))

    maintenance.truncate_and_reload(
        warehouse, ARTISTS, star.dim_artists(dataset.records), record_state
    )
    return union_batches(states)


def repair_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ids on stored plays of late-arriving songs; return all plays with repaired rows flagged."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(SONGPLAYS)
    repairs = maintenance.repair_unmatched_plays(
        warehouse, dataset.events, star.dim_songs(dataset.records)
    )
    plays = flag_new_keys(
        warehouse.read(SONGPLAYS), repairs, SONGPLAYS.key, "untouched"
    )
    return plays.select(*SONGPLAYS.names, (~F.col("untouched")).alias("repaired"))


def compact_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored plays into a few files sorted by key and return the table."""
    warehouse = Dataset(spark, data_dir).sandbox(SONGPLAYS)
    warehouse.compact(SONGPLAYS)
    return warehouse.read(SONGPLAYS)


def backfill_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the time dimension from the stored plays and return it with new rows flagged."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(SONGPLAYS, TIME)
    maintenance.backfill_time(warehouse)
    return flag_new_keys(warehouse.read(TIME), dataset.stored(TIME), TIME.key)
