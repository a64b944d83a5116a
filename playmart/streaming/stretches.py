"""Sessionize each user's plays into listening sessions, split by inactivity gaps.

Spark's session windows require a watermark, which would drop late plays, and they shuffle all of a
user's plays to one task. Instead, sessions are stored per day, so a play only affects its own daily
partition regardless of session length. A view merges sessions that span midnight.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import seconds_between, time_bucket
from playmart.plans.events import filter_registered_users, filter_plays
from playmart.scratch import ScratchDir
from playmart.streaming.runner import Schedule
from playmart.warehouse.specs import ByDay, TableSpec, seen_plays_spec
from playmart.warehouse.store import Warehouse

LISTENING_SESSION_PLAYS_SEEN = seen_plays_spec("stretches_seen")
LISTENING_SESSIONS = TableSpec(
    "stretches",
    {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "n_plays": "bigint",
    },
    key=("user_id", "started_at"),
)
DAILY_LISTENING_SESSIONS = TableSpec(
    "daily_stretches",
    LISTENING_SESSIONS.columns,
    key=("started_at", "user_id"),
    partitioning=ByDay("started_at"),
)

# Only sessions within one inactivity gap of midnight can merge across days, so the rest skip the sort.
_MERGE_ACROSS_MIDNIGHT_SQL = """
WITH parts AS (
    SELECT user_id, started_at, ended_at, n_plays,
        to_date(started_at - {pause}) < to_date(ended_at + {pause}) AS is_near_midnight
    FROM {daily}
), marked AS (
    SELECT *, started_at - lag(ended_at) OVER (PARTITION BY user_id ORDER BY started_at) > {pause} AS is_new
    FROM parts WHERE is_near_midnight
), numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY user_id ORDER BY started_at) AS stretch FROM marked
)
SELECT user_id, started_at, ended_at, n_plays FROM parts WHERE NOT is_near_midnight
UNION ALL
SELECT user_id, min(started_at), max(ended_at), sum(n_plays) FROM numbered GROUP BY user_id, stretch
"""


def sessionize_by_day(plays_df: DataFrame, max_pause: int = 1800) -> DataFrame:
    """Sessionize deduplicated plays, splitting at gaps over ``max_pause`` seconds and at midnight.

    A day's plays in the same ``max_pause``-second bucket always share a session, so they are
    pre-aggregated. The window then sorts at most one row per bucket for each user and day.
    """
    bound_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    intervals_df = plays_df.selectExpr(
        "user_id",
        "CAST(start_time AS date) AS day",
        "start_time AS started_at",
        "start_time AS ended_at",
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy("started_at")
    gap_seconds = seconds_between(
        F.lag("ended_at").over(user_day_window), F.col("started_at")
    )
    return (
        intervals_df.groupBy(
            "user_id", "day", time_bucket(F.col("started_at"), max_pause)
        )
        .agg(*bound_aggs, F.count("*").alias("n_plays"))
        .withColumn("follows_pause", gap_seconds > max_pause)
        .withColumn("stretch", F.count_if("follows_pause").over(user_day_window))
        .groupBy("user_id", "day", "stretch")
        .agg(*bound_aggs, F.sum("n_plays").alias("n_plays"))
        .drop("day", "stretch")
    )


def follow_stretches(
    warehouse: Warehouse, events: DataFrame, schedule: Schedule, max_pause: int = 1800
) -> StreamingQuery:
    """Start a streaming query that maintains the listening sessions in the ``stretches`` view.

    Each micro-batch inserts its plays into a seen-plays table, which deduplicates redelivered
    events, then recomputes the affected days from that table. No other daily partition is read or
    written, and retries are idempotent.
    """
    warehouse.create_tables([LISTENING_SESSION_PLAYS_SEEN, DAILY_LISTENING_SESSIONS])
    daily_table = warehouse.qualified(DAILY_LISTENING_SESSIONS)
    gap_interval = f"INTERVAL {max_pause:d} SECONDS"
    warehouse.create_view(
        LISTENING_SESSIONS,
        _MERGE_ACROSS_MIDNIGHT_SQL.format(daily=daily_table, pause=gap_interval),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            plays_df = scratch.save(batch_df)
            warehouse.insert_ignore(LISTENING_SESSION_PLAYS_SEEN, plays_df)
            affected_days_df = warehouse.read_near(
                LISTENING_SESSION_PLAYS_SEEN, plays_df
            )
            warehouse.replace_partitions(
                DAILY_LISTENING_SESSIONS, sessionize_by_day(affected_days_df, max_pause)
            )

    return schedule.start(
        filter_registered_users(filter_plays(events)).select(
            *LISTENING_SESSION_PLAYS_SEEN.names
        ),
        process_batch,
    )
