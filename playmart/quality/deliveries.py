"""Data quality checks on a raw delivery before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.times import from_epoch_millis
from playmart.functions.values import any_null, zero_if_null
from playmart.operators.joins import lookup_join
from playmart.operators.keys import keep_first
from playmart.operators.rows import clean_values
from playmart.plans.events import (
    is_play,
    filter_registered_users,
    filter_plays,
    with_event_keys,
)
from playmart.plans.star import USER_FIELDS
from playmart.schemas import LINEAGE_COLUMNS
from playmart.sources.json_lines import count_shapes
from playmart.warehouse.specs import SONGPLAYS, USERS, TableSpec


def detect_schema_drift(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count lines per top-level field and value type, marking missing schema fields ``absent``.

    Lines are pre-aggregated by file and record shape. There are few distinct shapes, so only a
    small result is exploded into fields.
    """
    shapes = count_shapes(lines)
    field = F.explode(F.array_union("names", F.lit(schema.names))).alias("field")
    # Search from the end because the last value of a duplicate JSON key takes precedence.
    position = F.array_position(F.reverse("names"), F.col("field")).cast("int")
    value_type = (
        F.when(position > 0, F.element_at("kinds", -position))
        .otherwise("absent")
        .alias("kind")
    )
    return (
        shapes.select("*", field)
        .groupBy(
            "field", value_type, F.col("field").isin(schema.names).alias("is_declared")
        )
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("file_path").alias("first_file"),
        )
    )


def reconcile_events(events: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """Count each file's events by expected load outcome; the five counts sum to ``n_events``."""
    key = list(SONGPLAYS.key)
    events = with_event_keys(events)
    totals = events.groupBy("file_path").agg(
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
        F.count_if(is_play() & ~any_null(key)).alias("n_keyed"),
    )
    deduplicated_counts = (
        keep_first(filter_plays(events).select(*key, "file_path"), key, ["file_path"])
        .join(stored_plays.select(*key, F.lit(True).alias("is_stored")), key, "left")
        .groupBy("file_path")
        .agg(F.count("*").alias("n_first"), F.count("is_stored").alias("n_stored"))
    )
    n_first = zero_if_null("n_first")
    n_stored = zero_if_null("n_stored")
    return totals.join(deduplicated_counts, "file_path", "left").select(
        "file_path",
        "n_events",
        (F.col("n_events") - F.col("n_plays")).alias("n_not_play"),
        (F.col("n_plays") - F.col("n_keyed")).alias("n_no_key"),
        (F.col("n_keyed") - n_first).alias("n_repeated"),
        n_stored.alias("n_stored"),
        (n_first - n_stored).alias("n_new"),
    )


def count_late_arrivals(events: DataFrame) -> DataFrame:
    """Count events by delivery date (the file name prefix) and number of days late."""
    event_date = from_epoch_millis(F.col("ts")).cast("date").alias("day")
    per_file = events.groupBy("file_path", event_date).agg(
        F.count("*").alias("n_events"), F.count_if(is_play()).alias("n_plays")
    )
    file_date_pattern = r"(?:\A|/)((?!0000)\d{4}-\d\d-\d\d)[^/]*\z"
    file_date = F.regexp_extract("file_path", file_date_pattern, 1).try_cast("date")
    return per_file.groupBy(
        file_date.alias("file_date"), F.datediff(file_date, "day").alias("days_late")
    ).agg(F.sum("n_events").alias("n_events"), F.sum("n_plays").alias("n_plays"))


def get_latest_profiles(events: DataFrame) -> DataFrame:
    """Build the users table from each user's latest play instead of the first in source order."""
    profiles = filter_registered_users(filter_plays(events)).withColumnsRenamed(
        USER_FIELDS
    )
    profiles = profiles.select(
        *USERS.names, *LINEAGE_COLUMNS, F.negative("ts").alias("age")
    )
    return clean_values(
        keep_first(profiles, USERS.key, ["age", *LINEAGE_COLUMNS]).select(*USERS.names)
    )


def find_discarded_values(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """Find values that deduplication discards because an earlier record has the same key.

    Returns one row per key, ``column_name`` and non-null ``lost_value`` that differs from
    ``kept_value``, with its record count and the first file that contains it.
    """
    key = list(spec.key)
    value_columns = [name for name in spec.names if name not in key]
    values = F.array(*[F.col(name).cast("string") for name in value_columns])
    records = candidates.select(*key, *LINEAGE_COLUMNS, values.alias("values"))
    deduplicated = keep_first(records, key, LINEAGE_COLUMNS).select(
        *key, F.col("values").alias("kept")
    )
    exploded = lookup_join(records, deduplicated, key, "inner").select(
        *key, "file_path", "kept", F.posexplode("values").alias("index", "lost_value")
    )
    kept_value = F.get("kept", "index")
    discarded_value = F.col("lost_value")
    column_name = F.get(F.lit(value_columns), "index").alias("column_name")
    return (
        exploded.filter(
            discarded_value.isNotNull() & ~discarded_value.eqNullSafe(kept_value)
        )
        .groupBy(*key, column_name, kept_value.alias("kept_value"), "lost_value")
        .agg(F.count("*").alias("n_records"), F.min("file_path").alias("first_file"))
    )
