"""Warehouse repairs and backfills that regular loads skip because they leave existing rows unchanged."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans import star
from playmart.scratch import ScratchDir
from playmart.warehouse.specs import SONGPLAYS, TIME, TableSpec
from playmart.warehouse.store import Warehouse


def repair_unmatched_plays(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> DataFrame:
    """Backfill song and artist ids on stored plays of late-arriving catalog songs.

    The fact table does not store titles, so they are read from the original ``events``. Only the
    affected months are rewritten. Return the key and new ids of each updated play.
    """
    key = list(SONGPLAYS.key)
    stored = warehouse.read_near(SONGPLAYS, star.get_play_times(events))
    unmatched = stored.filter(F.col("song_id").isNull()).select(*key)
    matched = star.get_play_ids(events, songs).filter(F.col("song_id").isNotNull())
    updates = ScratchDir(warehouse.spark).save(
        matched.join(unmatched, key, "left_semi")
    )
    warehouse.update(SONGPLAYS, updates)
    return updates


def backfill_time(warehouse: Warehouse) -> int:
    """Insert missing time dimension rows for stored plays, which calendar reports would otherwise omit."""
    times = warehouse.read(SONGPLAYS).select("start_time")
    return warehouse.insert_ignore(TIME, times, complete=star.with_calendar)


def truncate_and_reload(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    after_step: Callable[[str, TableSpec], None] = lambda step, table: None,
) -> None:
    """Refresh a table in place, preserving its location and grants.

    Rows are first written to a staging clone, ``<name>_new``; the target is truncated only after
    they all pass validation. If a later step fails, the clone is kept as the only complete copy.
    ``after_step`` is called after each step with the step name and the affected table.
    """
    after_step("start", spec)
    staging_spec = warehouse.clone_empty(spec, f"{spec.name}_new")
    after_step("clone", staging_spec)
    try:
        warehouse.append(staging_spec, rows)
    except Exception:
        warehouse.drop_tables([staging_spec])
        raise
    after_step("fill", staging_spec)
    warehouse.truncate(spec)
    after_step("truncate", spec)
    warehouse.append(spec, warehouse.read(staging_spec))
    after_step("reload", spec)
    warehouse.drop_tables([staging_spec])
