"""Reports on listening activity over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import time_bucket
from playmart.functions.values import zero_if_null
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_running_totals
from playmart.scratch import ScratchDir

SECONDS_PER_DAY = 86_400


def plays_by_weekday_hour(plays: DataFrame, times: DataFrame) -> DataFrame:
    """Count plays, paid plays and distinct listeners in each of the 168 hours of the week."""
    plays = plays.select(
        "start_time", "user_id", (F.col("level") == "paid").alias("is_paid")
    )
    counts = (
        lookup_join(
            plays, times.select("start_time", "weekday", "hour"), "start_time", "inner"
        )
        .groupBy("weekday", "hour")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if("is_paid").alias("n_paid"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    week_hours = plays.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine = week_hours.selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    )
    metrics = [
        zero_if_null(name).alias(name) for name in ("n_plays", "n_paid", "n_users")
    ]
    return hour_spine.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", *metrics
    )


def plays_cube(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays, listeners and songs by month, level and gender, with all subtotals.

    A cube with two distinct counts expands each input row 24 times. To reduce its input, plays are
    pre-aggregated to one row per user and one per song for each combination of dimension values.
    """
    dimensions = {
        "month_start": "all_months",
        "level": "all_levels",
        "gender": "all_genders",
    }
    month = F.trunc(F.col("start_time").cast("date"), "month").alias("month_start")
    plays = plays.select(month, "level", "user_id", "song_id")
    stacked_ids = F.expr(
        "stack(2, user_id, NULL, 1, NULL, song_id, 0) AS (user_id, song_id, n)"
    )
    pre_aggregated = (
        lookup_join(plays, users.select("user_id", "gender"), "user_id")
        .select(*dimensions, stacked_ids)
        .groupBy(*dimensions, "user_id", "song_id")
        .agg(F.sum("n").alias("n"))
    )
    return pre_aggregated.cube(*dimensions).agg(
        *[
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in dimensions.items()
        ],
        F.sum("n").alias("n_plays"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("song_id").alias("n_songs"),
    )


def peak_concurrency(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each day's peak concurrent plays and the earliest start time that reaches the peak.

    Uses a sweep line: a play contributes +1 at its start and -1 at its end. A play that crosses
    midnight adds another +1 there, so each day is summed independently, in one-minute buckets.
    """
    durations = songs.filter(
        (F.col("duration") > 0) & (F.col("duration") <= SECONDS_PER_DAY)
    )
    durations = durations.select("song_id", F.ceil("duration").alias("seconds"))
    plays = plays.select("start_time", "song_id").filter(F.col("song_id").isNotNull())
    end = F.timestamp_add("SECOND", F.col("seconds"), F.col("start_time"))
    intervals = lookup_join(plays, durations, "song_id", "inner").select(
        "start_time",
        end.alias("end_time"),
        end.cast("date").cast("timestamp_ntz").alias("midnight"),
    )
    deltas = intervals.selectExpr("""stack(3,
            start_time, 1, 1,
            if(midnight > start_time, midnight, NULL), 1, 0,
            end_time, -1, 0
        ) AS (instant, change, starts)""")
    net_deltas = (
        deltas.filter(F.col("instant").isNotNull())
        .groupBy("instant")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumn("play_date", F.col("instant").cast("date"))
    )
    net_deltas = ScratchDir(plays.sparkSession).save(net_deltas)
    minute = time_bucket(F.col("instant"), 60)
    concurrency = with_running_totals(
        net_deltas, ["play_date"], ["instant"], minute, running=F.col("change")
    )
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy("play_date")
        .agg(
            F.sum("starts").alias("n_plays"),
            F.max("running").alias("peak"),
            F.min_by("instant", F.struct(F.negative("running"), "instant")).alias(
                "peak_time"
            ),
        )
    )
