"""Load jobs that write to the warehouse.

Keyed loads are idempotent: they insert only missing rows. To recover from any failure, rerun the
same load; a partially loaded warehouse ends up in the same state as after an uninterrupted run.
"""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.operators.keys import Key, key_columns, prepare_batch
from playmart.operators.rows import MissingColumnError, union_batches, union_labelled
from playmart.plans import star
from playmart.plans.star import BULK, LoadMode
from playmart.schemas import LINEAGE_COLUMNS, TREE_SCHEMAS
from playmart.scratch import ScratchDir
from playmart.session import run_in_parallel
from playmart.sources.files import Listing, Root, list_tree
from playmart.sources.json_lines import JSON_FILES, ParsedBatch, stage_delivery
from playmart.sources.pipe_csv import read_staged
from playmart.warehouse.specs import (
    ARTISTS,
    QUARANTINE,
    REJECTS,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    TableSpec,
    rejected_files_spec,
)
from playmart.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Files found per input tree, and rows added per table."""

    files_found: dict[str, int]
    rows_added: dict[str, int]


@dataclass(frozen=True)
class BulkLoadReport:
    """The number of rows added, and one row per rejected file with the rejection reason."""

    rows_added: int
    refused: DataFrame


class _TableLoad(NamedTuple):
    spec: TableSpec
    write: Callable[[], int]
    rejected: DataFrame | None = None


def run_etl(
    warehouse: Warehouse,
    song_root: Root,
    log_root: Root,
    mode: LoadMode = BULK,
    strict: bool = False,
) -> LoadReport:
    """Load the ``.json`` files under both directories: the full catalog first, then all logs.

    Malformed lines go to the quarantine table. With ``strict``, any malformed line fails the load
    before anything is written.
    """
    roots = {"song": song_root, "log": log_root}
    with ScratchDir(warehouse.spark) as scratch:
        list_tasks = {
            tree: partial(list_tree, root, JSON_FILES, scratch)
            for tree, root in roots.items()
        }
        return load_files(
            warehouse, run_in_parallel(warehouse.spark, list_tasks), mode, strict
        )


def load_files(
    warehouse: Warehouse,
    listings: Mapping[str, Listing],
    mode: LoadMode = BULK,
    strict: bool = False,
) -> LoadReport:
    """Load the listed files of a ``song`` tree, a ``log`` tree or both. Each file is parsed once."""
    spark = warehouse.spark
    warehouse.create_tables([QUARANTINE])
    with ScratchDir(spark) as scratch:
        parse_tasks = {
            tree: partial(stage_delivery, files, TREE_SCHEMAS[tree], scratch, strict)
            for tree, files in listings.items()
        }
        batches = run_in_parallel(spark, parse_tasks)
        bad_lines = {tree: batch.bad_lines for tree, batch in batches.items()}
        write_tasks = {
            "records": partial(_load_parsed_batches, warehouse, batches, mode),
            "bad lines": partial(quarantine, warehouse, bad_lines),
        }
        rows_added, n_quarantined = run_in_parallel(spark, write_tasks).values()
    files_found = {tree: batch.n_files for tree, batch in batches.items()}
    report = LoadReport(files_found, {**rows_added, QUARANTINE.name: n_quarantined})
    logger.info(
        "Files found: %s. Rows added: %s.", report.files_found, report.rows_added
    )
    return report


def _load_parsed_batches(
    warehouse: Warehouse, deliveries: Mapping[str, ParsedBatch], mode: LoadMode
) -> Counter:
    rows_added = Counter()
    for tree, loader in (("song", load_catalog), ("log", load_events)):
        if tree in deliveries:
            rows_added.update(loader(warehouse, deliveries[tree].records, mode))
    return rows_added


def quarantine(warehouse: Warehouse, bad_lines: Mapping[str, DataFrame]) -> int:
    """Quarantine each tree's malformed lines for repair. Return the number of newly inserted lines."""
    lines = union_labelled(bad_lines, "tree").withColumn(
        "quarantine_id", F.xxhash64("tree", *LINEAGE_COLUMNS, "body")
    )
    return warehouse.insert_ignore(QUARANTINE, lines)


def load_catalog(
    warehouse: Warehouse,
    records: DataFrame,
    mode: LoadMode = BULK,
    tables: Sequence[TableSpec] = (SONGS, ARTISTS),
) -> dict[str, int]:
    """Insert new songs and artists from catalog records. Return the number of rows added per table."""

    def plan_load(spec: TableSpec, candidates: star.Candidates) -> _TableLoad:
        accepted, rejected = candidates
        return _TableLoad(
            spec,
            lambda: warehouse.insert_ignore(spec, accepted, LINEAGE_COLUMNS),
            rejected,
        )

    builders = {SONGS.name: star.song_candidates, ARTISTS.name: star.artist_candidates}
    warehouse.create_tables([*tables, REJECTS])
    return _write_all(
        warehouse,
        [plan_load(spec, builders[spec.name](records, mode)) for spec in tables],
    )


def load_events(
    warehouse: Warehouse,
    events: DataFrame,
    mode: LoadMode = BULK,
    tables: Sequence[TableSpec] = (TIME, USERS, SONGPLAYS),
) -> dict[str, int]:
    """Insert new timestamps, users and plays from log events. Return the number of rows added per table.

    Songs are looked up in the currently stored catalog, so load the catalog first.
    """
    builders = {
        TIME.name: _plan_time_load,
        USERS.name: _plan_users_load,
        SONGPLAYS.name: _plan_plays_load,
    }
    warehouse.create_tables(
        [*(STAR_TABLES if SONGPLAYS in tables else tables), REJECTS]
    )
    return _write_all(
        warehouse, [builders[spec.name](warehouse, events, mode) for spec in tables]
    )


def _plan_time_load(
    warehouse: Warehouse, events: DataFrame, mode: LoadMode
) -> _TableLoad:
    times = star.get_play_times(events)
    return _TableLoad(
        TIME, lambda: warehouse.insert_ignore(TIME, times, complete=star.with_calendar)
    )


def _plan_users_load(
    warehouse: Warehouse, events: DataFrame, mode: LoadMode
) -> _TableLoad:
    accepted, rejected = star.get_user_candidates(events, mode)

    def write() -> int:
        if mode.update_levels:
            return warehouse.upsert(
                USERS, star.with_last_level(accepted), update=["level"]
            )
        return warehouse.insert_ignore(USERS, accepted, LINEAGE_COLUMNS)

    return _TableLoad(USERS, write, rejected)


def _plan_plays_load(
    warehouse: Warehouse, events: DataFrame, mode: LoadMode
) -> _TableLoad:
    accepted, rejected = star.get_play_candidates(events, mode)

    # Duplicate and existing plays are dropped first, in one shuffle, so only new plays are looked up.
    def enrich_plays(new_plays: DataFrame) -> DataFrame:
        return star.finish_plays(
            new_plays, warehouse.read(SONGS), warehouse.read(ARTISTS), mode
        )

    return _TableLoad(
        SONGPLAYS,
        lambda: warehouse.insert_ignore(
            SONGPLAYS, accepted, LINEAGE_COLUMNS, enrich_plays
        ),
        rejected,
    )


def _write_all(warehouse: Warehouse, loads: Sequence[_TableLoad]) -> dict[str, int]:
    write_tasks = {load.spec.name: load.write for load in loads}
    rejected = [load.rejected for load in loads if load.rejected is not None]
    if rejected:
        write_tasks[REJECTS.name] = lambda: warehouse.insert_ignore(
            REJECTS, union_batches(rejected)
        )
    return run_in_parallel(warehouse.spark, write_tasks)


def load_json(
    warehouse: Warehouse,
    target: TableSpec,
    root: Root,
    schema: StructType,
    mapping: Mapping[str, str],
    key: Key | None = None,
    strict: bool = False,
) -> LoadReport:
    """Clean the JSON Lines records under ``root`` and append them to a table.

    ``mapping`` maps JSON field names to column names. ``key`` names the target columns that are
    kept non-null and unique within each file; there is no deduplication across files. Malformed lines
    are quarantined under the table's name, or with ``strict`` fail the load before anything is written.
    """
    column_mapping = resolve_field_mapping(schema, mapping)
    dedup_key = None if key is None else ["file_path", *key_columns(key)]
    warehouse.create_tables([target, QUARANTINE])
    with ScratchDir(warehouse.spark) as scratch:
        batch = stage_delivery(
            list_tree(root, JSON_FILES, scratch), schema, scratch, strict
        )
        rows_added = {
            QUARANTINE.name: quarantine(warehouse, {target.name: batch.bad_lines}),
            target.name: warehouse.append(
                target,
                prepare_batch(
                    batch.records, column_mapping, dedup_key, LINEAGE_COLUMNS
                ),
            ),
        }
    logger.info("Files found: %d. Rows added: %s.", batch.n_files, rows_added)
    return LoadReport({target.name: batch.n_files}, rows_added)


def resolve_field_mapping(
    schema: StructType, mapping: Mapping[str, str]
) -> dict[str, str]:
    """Validate the mapping's JSON field names and lowercase them to match the parsed columns."""
    unknown_fields = [name for name in mapping if name not in schema.names]
    if unknown_fields:
        raise MissingColumnError(f"The schema has no fields {unknown_fields}.")
    return {name.lower(): column for name, column in mapping.items()}


def load_staged_files(
    warehouse: Warehouse,
    target: TableSpec,
    root: Root,
    source_spec: TableSpec | None = None,
) -> BulkLoadReport:
    """Bulk-load the pipe-delimited files under ``root``; one bad record rejects the whole file.

    A keyed target receives the first row for each new key; an unkeyed target receives every row.
    ``source_spec`` defines the file columns and defaults to the target; ``file_path`` is also available.
    The table ``<target>_refused_files`` lists the files rejected by the latest load.
    """
    warehouse.create_tables([target])
    with ScratchDir(warehouse.spark) as scratch:
        staged = read_staged(root, source_spec or target, scratch)
        if target.key:
            rows_added = warehouse.insert_ignore(
                target, staged.rows, ["file_path", "position"]
            )
        else:
            rows_added = warehouse.append(target, staged.rows)
        rejected_files = warehouse.publish(rejected_files_spec(target), staged.refused)
    logger.info(
        "Added %d rows to %s and refused %d files.",
        rows_added,
        target.name,
        rejected_files.count(),
    )
    return BulkLoadReport(rows_added, rejected_files)
