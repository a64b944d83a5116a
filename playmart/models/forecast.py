"""Forecast a week of hourly play counts from the preceding weeks.

Spark aggregates the plays into hourly counts. The model uses only those counts, 168 per week.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import time_literal
from playmart.functions.values import zero_if_null
from playmart.scratch import ScratchDir

HOURS_PER_WEEK = 168


@dataclass(frozen=True)
class Forecast:
    """A one-week forecast. ``hours`` has ``hour_start``, ``n_actual`` and ``forecast`` for all 168 hours.

    ``baseline`` is the previous week's mean hourly count, the naive forecast that a model must beat.
    """

    hours: DataFrame
    baseline: float

    def errors(self) -> dict[str, float]:
        """Return the mean absolute errors of the ``model`` and the ``baseline``."""
        actual = F.col("n_actual")
        model_mae = F.avg(F.abs(actual - F.col("forecast"))).alias("model")
        baseline_mae = F.avg(F.abs(actual - self.baseline)).alias("baseline")
        return self.hours.agg(model_mae, baseline_mae).first().asDict()


def forecast_week(plays: DataFrame, start: datetime) -> Forecast:
    """Forecast the 168 hours from ``start`` using all earlier plays, giving older weeks less weight."""
    start_time = F.col("start_time")
    hour = F.col("hour")
    offset_seconds = (start_time - time_literal(start)).cast("decimal(18,6)")
    hourly_counts = ScratchDir(plays.sparkSession).save(
        plays.filter(start_time < time_literal(start + timedelta(weeks=1)))
        .groupBy(F.floor(F.floor(offset_seconds).cast("bigint") / 3600).alias("hour"))
        .count()
    )
    weeks = defaultdict(lambda: np.zeros(HOURS_PER_WEEK))
    for hour_offset, count in hourly_counts.filter(hour < 0).collect():
        weeks[hour_offset // HOURS_PER_WEEK][hour_offset % HOURS_PER_WEEK] = count
    forecast = _seasonal_forecast(
        np.array([weeks[week_offset] for week_offset in sorted(weeks)])
    )
    forecast_array = F.from_json(F.lit(str(forecast.tolist())), "array<double>")

    horizon = plays.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    hours = horizon.join(hourly_counts, "hour", "left").select(
        F.timestamp_add("HOUR", hour, time_literal(start)).alias("hour_start"),
        zero_if_null("count").alias("n_actual"),
        F.get(forecast_array, hour.cast("int")).alias("forecast"),
    )
    return Forecast(hours, float(weeks[-1].mean()))


def _seasonal_forecast(weeks: np.ndarray) -> np.ndarray:
    """Scale a long-run seasonal profile by a recency-weighted weekly total, using only weeks with plays."""
    if not len(weeks):
        return np.zeros(HOURS_PER_WEEK)
    # Clip outliers: a one-off spike, such as a premiere, does not predict the same hour next week.
    hourly_median = np.median(weeks, axis=0)
    weeks = np.minimum(weeks, 4 * (hourly_median + hourly_median.mean() + 1))
    age_weeks = np.arange(len(weeks))[::-1]
    total = np.average(weeks.sum(axis=1), weights=0.5**age_weeks)
    profile = np.average(weeks, axis=0, weights=0.9**age_weeks).reshape(7, 24)
    profile /= profile.sum()
    # Individual hours are noisy, so shrink them halfway toward day-of-week share times hour-of-day share.
    smoothed = np.outer(profile.sum(axis=1), profile.sum(axis=0))
    return total * ((profile + smoothed) / 2).ravel()
