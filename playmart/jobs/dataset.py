"""Dataset directory layout: one ``<name>.parquet`` per table.

* ``song_records`` and ``log_events``: parsed input records with their file path and line number.
* ``song_lines``, ``log_lines`` and ``staged_csv``: archives of raw files.
* ``stored_*``: a snapshot of the five warehouse tables and the quarantine table.
* ``line_repairs``: attempts to repair quarantined lines.
* ``pages`` and ``artist_pages``: HTML of web pages and fan pages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.schemas import LOG_SCHEMA, SONG_SCHEMA
from playmart.scratch import ScratchDir
from playmart.session import run_in_parallel
from playmart.sources.archive import restore_tree
from playmart.sources.files import FileTree
from playmart.warehouse.specs import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playmart.warehouse.store import Warehouse

SNAPSHOT_NAMES = {
    SONGPLAYS.name: "stored_plays",
    USERS.name: "stored_users",
    SONGS.name: "stored_songs",
    ARTISTS.name: "stored_artists",
    TIME.name: "stored_times",
}


def _records_ddl(schema: StructType) -> str:
    fields = [
        f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
    ]
    return ", ".join(["file_path string", "line_no bigint", *fields])


SCHEMAS = {
    "song_records": _records_ddl(SONG_SCHEMA),
    "log_events": _records_ddl(LOG_SCHEMA),
    "song_lines": "file_path string, line_no bigint, body string",
    "log_lines": "file_path string, line_no bigint, body string",
    "staged_csv": "file_path string, body string",
    "stored_quarantine": "quarantine_id bigint, tree string, file_path string, line_no bigint, body string",
    "line_repairs": "repair_id bigint, quarantine_id bigint, body string",
    **dict.fromkeys(
        ["pages", "artist_pages"], "page_id bigint, url string, html string"
    ),
    **{SNAPSHOT_NAMES[spec.name]: spec.ddl for spec in STAR_TABLES},
}


class Dataset:
    """Read tables from a dataset directory and create temporary copies of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def events(self) -> DataFrame:
        return self.table("log_events")

    @property
    def records(self) -> DataFrame:
        return self.table("song_records")

    def json_lines(self, tree: str) -> DataFrame:
        """Read the archived lines of the ``.json`` files in the ``song`` or ``log`` tree."""
        return self.table(f"{tree}_lines").filter(F.col("file_path").endswith(".json"))

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read the snapshot of a warehouse table."""
        return self.table(SNAPSHOT_NAMES[spec.name])

    def restore(self, archive: str) -> FileTree:
        """Extract an archive table into a temporary directory."""
        return restore_tree(self.table(archive), ScratchDir(self.spark).folder)

    def sandbox(self, *seed_tables: TableSpec) -> Warehouse:
        """Create a temporary warehouse with the given tables seeded from the snapshot."""
        warehouse = Warehouse.temporary(self.spark)
        warehouse.create_tables(seed_tables)
        copy_tasks = {
            spec.name: partial(
                warehouse.append, spec.unconstrained(), self.stored(spec)
            )
            for spec in seed_tables
        }
        run_in_parallel(self.spark, copy_tasks)
        return warehouse
