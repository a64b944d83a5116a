"""Track each user's current subscription level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.plans.events import LEVELS, filter_registered_users
from playmart.schemas import LINEAGE_COLUMNS
from playmart.streaming.runner import Schedule
from playmart.warehouse.specs import TableSpec
from playmart.warehouse.store import Warehouse

CURRENT_LEVELS = TableSpec(
    "current_levels",
    {
        "user_id": "bigint",
        "level": "string",
        "as_of": "timestamp_ntz",
        "first_seen": "timestamp_ntz",
        "ever_paid": "boolean",
    },
    key=("user_id",),
)
# Changelog of user state per micro-batch. Each user's row with the highest n_events is current.
LEVEL_CHANGES = TableSpec(
    "level_changes", {"n_events": "bigint", **CURRENT_LEVELS.columns}
)


def follow_levels(
    warehouse: Warehouse,
    events: DataFrame,
    schedule: Schedule,
    compact_every: int = 100,
) -> StreamingQuery:
    """Maintain ``current_levels`` by event time, so that a late event never overwrites a newer one.

    The state store holds one row per user and emits the rows updated by each micro-batch. These are
    appended to a changelog table, and ``current_levels`` is a view of the latest row per user. The
    changelog is compacted every ``compact_every`` micro-batches to remove superseded rows.
    """
    warehouse.create_tables([LEVEL_CHANGES])
    latest_sql = f"""
        SELECT inline(array(max(struct({", ".join(LEVEL_CHANGES.names)}))))
        FROM {warehouse.qualified(LEVEL_CHANGES)} GROUP BY user_id
    """
    warehouse.create_view(
        CURRENT_LEVELS, f"SELECT {', '.join(CURRENT_LEVELS.names)} FROM ({latest_sql})"
    )
    levels_df = (
        filter_registered_users(events.filter(F.col("level").isin(*LEVELS)))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min_by("level", F.struct(F.negative("ts"), *LINEAGE_COLUMNS)).alias(
                "level"
            ),
            F.max("start_time").alias("as_of"),
            F.min("start_time").alias("first_seen"),
            F.bool_or(F.col("level") == "paid").alias("ever_paid"),
        )
    )

    def append_changes(changes_df: DataFrame, batch_id: int) -> None:
        warehouse.append(LEVEL_CHANGES, changes_df)
        if (batch_id + 1) % compact_every == 0:
            warehouse.replace(LEVEL_CHANGES, warehouse.spark.sql(latest_sql))

    return schedule.start(levels_df, append_changes, "update")
