"""Reports on listener engagement, retention and subscription levels.

Plays are aggregated to one row per user and day, or week, before any per-user window function.
Window partition size is then bounded by the date range, even for a user with a third of all plays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import time_bucket, week_start
from playmart.functions.values import zero_if_null, sum_where
from playmart.operators.joins import lookup_join
from playmart.operators.keys import keep_first
from playmart.operators.rows import filter_equals, union_batches
from playmart.operators.sequences import with_next, with_running_totals
from playmart.plans.events import LEVELS, PLAY_PAGE, filter_registered_users
from playmart.schemas import LINEAGE_COLUMNS
from playmart.scratch import ScratchDir
from playmart.warehouse.specs import TableSpec

MILLIS_PER_HOUR = 3_600_000

# Free-to-paid funnel stages, each mapped to the column values that an event must match.
UPGRADE_STAGES = {
    "free_play": {"page": PLAY_PAGE, "level": "free"},
    "upgrade_page": {"page": "Upgrade"},
    "submitted": {"page": "Submit Upgrade"},
    "paid_play": {"page": PLAY_PAGE, "level": "paid"},
}

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    {
        "user_id": "bigint",
        "version_no": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "n_events": "bigint",
    },
    key=("user_id", "version_no"),
)


def listening_summary(users: DataFrame, plays: DataFrame) -> DataFrame:
    """Summarize each user's play counts, active days, longest daily streak and top artist."""
    daily_plays = plays.groupBy(
        "user_id", F.col("start_time").cast("date").alias("day")
    ).agg(
        F.count("*").alias("n"),
        F.min("start_time").alias("first"),
        F.max("start_time").alias("last"),
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streak_length = F.count("*").over(Window.partitionBy("user_id", "streak"))
    activity = (
        daily_plays.withColumn("streak", streak_id)
        .withColumn("streak_length", streak_length)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_plays"),
            F.min("first").alias("first_play"),
            F.max("last").alias("last_play"),
            F.count("*").alias("n_days"),
            F.max("streak_length").alias("longest_streak"),
        )
    )
    distinct_counts = plays.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("song_id").alias("n_songs"),
    )
    top_artist = F.min_by("artist_id", F.struct(F.negative("count"), "artist_id"))
    artist_counts = (
        plays.filter(F.col("artist_id").isNotNull())
        .groupBy("user_id", "artist_id")
        .count()
    )
    top_artists = artist_counts.groupBy("user_id").agg(
        top_artist.alias("top_artist_id")
    )

    profiles = users.select("user_id", "level")
    for metrics in (activity, distinct_counts, top_artists):
        profiles = profiles.join(metrics, "user_id", "left")
    return profiles.select(
        "user_id",
        "level",
        *[
            zero_if_null(name).alias(name)
            for name in ("n_plays", "n_sessions", "n_songs")
        ],
        "first_play",
        "last_play",
        *[zero_if_null(name).alias(name) for name in ("n_days", "longest_streak")],
        "top_artist_id",
    )


def rolling_active_users(
    plays: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact daily counts of new users and of active users in each trailing window of days.

    An active day counts toward a window only once the user's previous active day falls outside it.
    Its contribution thus depends only on its date and the preceding gap, so user-days are
    aggregated by those before being exploded to the dates they affect.
    """
    max_window = max(windows)
    user_days = plays.select(
        "user_id", F.col("start_time").cast("date").alias("day")
    ).distinct()
    gap = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    gap_counts = (
        user_days.select(
            "day",
            gap.isNull().alias("is_new"),
            F.least(gap, F.lit(max_window)).alias("gap"),
        )
        .groupBy("day", "is_new", "gap")
        .agg(F.count("*").alias("n"))
    )
    age = F.col("age")
    conditions = {f"users_{w}d": (age < w) & (age + F.col("gap") >= w) for w in windows}
    conditions["new_users"] = F.col("is_new") & (age == 0)
    counts = (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_window - 1)))
        )
        .groupBy(F.date_add("day", age).alias("play_date"))
        .agg(
            *[
                sum_where(condition, "n").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    date_range = F.sequence(
        F.min("start_time").cast("date"), F.max("start_time").cast("date")
    )
    date_spine = plays.agg(date_range.alias("dates")).select(
        F.explode("dates").alias("play_date")
    )
    metrics = [zero_if_null(name).alias(name) for name in conditions]
    return date_spine.join(counts, "play_date", "left").select("play_date", *metrics)


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first play."""
    user_weeks = plays.select(
        "user_id", week_start(F.col("start_time")).alias("week")
    ).distinct()
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    active_counts = user_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("n_active")
    )
    cohort_size = F.first("n_active").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return active_counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        (F.col("n_active") / cohort_size).alias("retention"),
    )


def level_history(events: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of each user's subscription level by event time."""
    hourly_runs = ScratchDir(events.sparkSession).save(_hourly_level_runs(events))
    hour = F.col("hour")
    runs = with_next(
        hourly_runs, ["user_id"], "valid_from", hour, ["level", "valid_from"]
    )
    changed_at = F.when(F.col("next.level") != F.col("level"), F.col("next.valid_from"))
    runs = runs.withColumn("valid_to", changed_at).drop("next")
    change_flag = F.col("valid_to").isNotNull().cast("int")
    runs_with_totals = with_running_totals(
        runs, ["user_id"], ["valid_from"], hour, n_changes=change_flag
    )
    version_no = (F.col("n_changes") - change_flag + 1).cast("int").alias("version_no")
    return runs_with_totals.groupBy("user_id", version_no, "level").agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.sum("n_events").alias("n_events"),
    )


def _hourly_level_runs(events: DataFrame) -> DataFrame:
    """Collapse consecutive same-level events per user and hour, greatly reducing the row count."""
    key = ["start_time", "user_id"]
    level_events = filter_registered_users(events.filter(F.col("level").isin(*LEVELS)))
    hour_window = Window.partitionBy("hour", "user_id").orderBy("start_time")
    return (
        keep_first(
            level_events.select(*key, "level", *LINEAGE_COLUMNS), key, LINEAGE_COLUMNS
        )
        .withColumn("hour", time_bucket(F.col("start_time"), 3600))
        .withColumn("is_change", F.col("level") != F.lag("level").over(hour_window))
        .withColumn("run", F.count_if("is_change").over(hour_window))
        .groupBy("hour", "user_id", "run", "level")
        .agg(F.min("start_time").alias("valid_from"), F.count("*").alias("n_events"))
        .drop("run")
    )


def funnel(
    events: DataFrame, stages: dict[str, dict[str, str]] = UPGRADE_STAGES
) -> DataFrame:
    """Count users who reach each of ``stages`` in order, with mean hours since the first stage.

    A user reaches a stage at their earliest matching event at or after the previous stage.
    """
    events = filter_registered_users(events)
    stage_users, summaries = None, []
    for stage_no, (stage, filters) in enumerate(stages.items(), start=1):
        stage_events = filter_equals(events, filters).select("user_id", "ts")
        if stage_users is None:
            stage_events = stage_events.withColumn("entered", F.col("ts"))
        else:
            stage_events = lookup_join(
                stage_events, stage_users, "user_id", "inner"
            ).filter("ts >= reached")
        stage_users = stage_events.groupBy("user_id").agg(
            F.min("entered").alias("entered"), F.min("ts").alias("reached")
        )
        elapsed_hours = (F.col("reached") - F.col("entered")) / MILLIS_PER_HOUR
        summary = F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_users"),
            F.avg(elapsed_hours).alias("mean_hours"),
        )
        summaries.append(stage_users.agg(summary.alias("summary")))
    combined = union_batches(summaries).agg(
        F.sort_array(F.collect_list("summary")).alias("stages"),
        F.max("summary.n_users").alias("n_entered"),
    )
    conversion_rate = F.try_divide("n_users", "n_entered").alias("share")
    stage_metrics = combined.select(F.inline("stages"), "n_entered")
    return stage_metrics.select(
        "stage_no", "stage", "n_users", conversion_rate, "mean_hours"
    )
