"""Reprocess quarantined lines after they have been repaired."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import zero_if_null
from playmart.operators.rows import union_batches
from playmart.plans import star
from playmart.schemas import LINEAGE_COLUMNS, TREE_SCHEMAS
from playmart.scratch import ScratchDir
from playmart.session import run_in_parallel
from playmart.sources.json_lines import select_valid_records, parse_lines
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
)
from playmart.warehouse.store import Warehouse

_REPORTED_COLUMNS = {
    SONGS.name: ["song_id", "artist_id"],
    SONGPLAYS.name: ["song_id", "artist_id", *SONGPLAYS.key],
}


def reload_quarantine(warehouse: Warehouse, repairs: DataFrame) -> DataFrame:
    """Load the lines fixed by ``(repair_id, quarantine_id, body)`` rows and remove them from quarantine.

    Only the latest repair per line is applied. Return one row per originally quarantined line with
    that ``repair_id``; the ``outcome`` (``waiting``, ``still_bad`` or ``released``); ``n_added``, the
    number of rows inserted from it; and the ids, timestamp and user of any inserted song or play.

    The catalog is loaded before any play is looked up. The quarantine table is updated last, so an
    interrupted run loses no lines and is safe to retry.
    """
    spark = warehouse.spark
    warehouse.create_tables([*STAR_TABLES, REJECTS, QUARANTINE])
    latest_repairs = repairs.groupBy("quarantine_id").agg(
        F.max(F.struct("repair_id", "body")).alias("repair")
    )
    with ScratchDir(spark) as scratch:
        lines = warehouse.read(QUARANTINE).join(latest_repairs, "quarantine_id", "left")
        # Lines from different batches can share a path and line number, so quarantine_id breaks ties.
        sort_key = F.struct("line_no", "quarantine_id").alias("line_no")
        lines = scratch.save(lines.select("tree", "file_path", sort_key, "repair.*"))

        def parse(tree: str) -> DataFrame:
            tree_lines = lines.filter(F.col("tree") == tree)
            schema = TREE_SCHEMAS[tree]
            return scratch.save(
                select_valid_records(parse_lines(tree_lines, schema), schema)
            )

        records, events = run_in_parallel(
            spark, {tree: partial(parse, tree) for tree in ("song", "log")}
        ).values()
        inserted = _load_repaired_records(warehouse, records, events, scratch)
        released = records.select("line_no").union(events.select("line_no"))
        outcomes = ScratchDir(spark).save(
            _summarize_repair_outcomes(lines, released, inserted)
        )
        if not released.isEmpty():
            released_ids = released.select("line_no.quarantine_id")
            warehouse.replace(
                QUARANTINE,
                warehouse.read(QUARANTINE).join(
                    released_ids, "quarantine_id", "left_anti"
                ),
            )
    return outcomes


def _load_repaired_records(
    warehouse: Warehouse, records: DataFrame, events: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Insert new rows into the five star schema tables and return each inserted row's source line."""

    def insert_new_rows(
        spec: TableSpec, df: DataFrame, enrich: Callable = lambda df: df
    ) -> DataFrame:
        new_rows = scratch.save(enrich(warehouse.new_rows(spec, df, LINEAGE_COLUMNS)))
        warehouse.append(spec, new_rows)
        return new_rows.select("line_no", *_REPORTED_COLUMNS.get(spec.name, ()))

    def enrich_plays(new_plays: DataFrame) -> DataFrame:
        return star.finish_plays(new_plays, warehouse.read(SONGS), carried=["line_no"])

    def load_tables(*loads: tuple) -> list[DataFrame]:
        return [
            *run_in_parallel(
                warehouse.spark,
                {load[0].name: partial(insert_new_rows, *load) for load in loads},
            ).values()
        ]

    songs = star.song_candidates(records)
    artists = star.artist_candidates(records)
    users = star.get_user_candidates(events)
    plays = star.get_play_candidates(events)
    inserted = load_tables((SONGS, songs.accepted), (ARTISTS, artists.accepted))
    inserted += load_tables(
        (
            TIME,
            star.get_play_times(events, carried=LINEAGE_COLUMNS),
            star.with_calendar,
        ),
        (USERS, users.accepted),
        (SONGPLAYS, plays.accepted, enrich_plays),
    )
    rejected = union_batches(
        candidates.rejected for candidates in (songs, artists, users, plays)
    )
    warehouse.insert_ignore(
        REJECTS, rejected.withColumn("line_no", F.col("line_no.line_no"))
    )
    return union_batches(inserted, fill_missing=True)


def _summarize_repair_outcomes(
    lines: DataFrame, released: DataFrame, inserted: DataFrame
) -> DataFrame:
    report_columns = _REPORTED_COLUMNS[SONGPLAYS.name]
    line_stats = inserted.groupBy("line_no").agg(
        F.count("*").alias("n"), *(F.max(name).alias(name) for name in report_columns)
    )
    unreleased_outcome = F.when(F.col("repair_id").isNull(), "waiting").otherwise(
        "still_bad"
    )
    return (
        lines.join(released.withColumn("outcome", F.lit("released")), "line_no", "left")
        .join(line_stats, "line_no", "left")
        .select(
            "line_no.quarantine_id",
            "repair_id",
            F.coalesce("outcome", unreleased_outcome).alias("outcome"),
            zero_if_null("n").cast("int").alias("n_added"),
            *report_columns,
        )
    )
