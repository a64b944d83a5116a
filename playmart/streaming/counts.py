"""Event-time play counts: per hour, and per artist over a one-week sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import hour_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k_per_group
from playmart.plans.events import filter_keyed_events, filter_plays
from playmart.scratch import ScratchDir
from playmart.streaming.runner import Schedule
from playmart.warehouse.specs import ByMonth, TableSpec, seen_plays_spec
from playmart.warehouse.store import Warehouse

HOURLY_PLAYS_SEEN = seen_plays_spec("hourly_plays_seen")
HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    {"hour_start": "timestamp_ntz", "n_plays": "bigint", "n_users": "bigint"},
    key=("hour_start",),
    partitioning=ByMonth("hour_start"),
)
TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    {
        "window_start": "date",
        "rank": "int",
        "artist_id": "string",
        "name": "string",
        "n_plays": "bigint",
    },
    key=("window_start", "rank"),
)


def follow_hourly_plays(
    warehouse: Warehouse, events: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain exact hourly play and distinct user counts in ``hourly_plays``, ignoring duplicate events.

    Each micro-batch inserts new plays into a deduplication table and recomputes the affected hours.
    Only the affected days of that table are read, and only the affected monthly partitions of
    ``hourly_plays`` are rewritten.
    """
    warehouse.create_tables([HOURLY_PLAYS_SEEN, HOURLY_PLAYS])
    hour = hour_start(F.col("start_time")).alias("hour_start")

    def upsert_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            plays_df = scratch.save(batch_df)
            warehouse.insert_ignore(HOURLY_PLAYS_SEEN, plays_df)
            affected_hours_df = scratch.save(plays_df.select(hour).distinct())
            hour_bounds = F.explode(
                F.array(
                    "hour_start", F.expr("hour_start + INTERVAL 3599.999999 SECONDS")
                )
            )
            seen_df = warehouse.read_around(
                HOURLY_PLAYS_SEEN,
                affected_hours_df.select(hour_bounds.alias("start_time")),
            )
            counts_df = (
                lookup_join(
                    seen_df.select(hour, "user_id"),
                    affected_hours_df,
                    "hour_start",
                    "left_semi",
                )
                .groupBy("hour_start")
                .agg(
                    F.count("*").alias("n_plays"),
                    F.count_distinct("user_id").alias("n_users"),
                )
            )
            warehouse.upsert(HOURLY_PLAYS, counts_df)

    return schedule.start(
        filter_keyed_events(filter_plays(events)).select(*HOURLY_PLAYS_SEEN.names),
        upsert_hourly_counts,
    )


def follow_trending_artists(
    warehouse: Warehouse,
    plays_df: DataFrame,
    artists_df: DataFrame,
    schedule: Schedule,
    days: int = 7,
    k: int = 5,
) -> StreamingQuery:
    """Maintain the top ``k`` artists per sliding window in ``trending_artists``.

    A window starts at each midnight and spans ``days`` days. Counts are held in the state store
    and never decrease, so only the previous top ``k`` and artists with updated counts need ranking.
    """
    warehouse.create_tables([TRENDING_ARTISTS])
    counts_df = (
        plays_df.filter(F.col("artist_id").isNotNull())
        .groupBy(F.window("start_time", f"{days} days", "1 day"), "artist_id")
        .agg(F.count("*").alias("n_plays"))
        .select(
            F.col("window.start").cast("date").alias("window_start"),
            "artist_id",
            "n_plays",
        )
    )

    def update_rankings(updated_counts_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            warehouse.read(TRENDING_ARTISTS)
            .select(*updated_counts_df.columns)
            .unionByName(updated_counts_df)
            .groupBy("window_start", "artist_id")
            .agg(F.max("n_plays").alias("n_plays"))
        )
        top_artists_df = top_k_per_group(
            candidates_df, ["window_start"], "n_plays", ["artist_id"], k
        )
        enriched_df = lookup_join(
            top_artists_df, artists_df.select("artist_id", "name"), "artist_id"
        )
        warehouse.replace(TRENDING_ARTISTS, enriched_df)

    return schedule.start(counts_df, update_rankings, "update")
