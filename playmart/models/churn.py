"""Churn prediction for recently active listeners."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import sum_where
from playmart.models.logistic import fit_logistic
from playmart.scratch import ScratchDir

FEATURES = (
    "volume",
    "recent_days",
    "last_week_days",
    "silence",
    "regularity",
    "tenure",
)


def predict_churn(
    plays: DataFrame,
    cutoff: date,
    recent_days: int = 28,
    horizon_days: int = 14,
    n_periods: int = 3,
) -> DataFrame:
    """Predict the probability that each user recently active before ``cutoff`` has no plays in the horizon.

    The model is trained on snapshots at ``n_periods`` earlier cutoffs, whose horizons all end by
    ``cutoff``. Returns ``user_id``, ``n_recent``, ``churned`` and ``probability``. ``churned`` is
    the observed label, and is the only column that uses data from the cutoff onward.
    """
    cutoffs = [cutoff - timedelta(days=horizon_days * i) for i in range(n_periods + 1)]
    user_features = ScratchDir(plays.sparkSession).save(
        _build_user_features(plays, cutoffs, recent_days, horizon_days)
    )
    model = fit_logistic(
        user_features.filter(F.col("cutoff") < cutoff),
        FEATURES,
        "churned",
        penalty=0.01,
    )
    probability = F.round(model.probability(), 6).alias("probability")
    return user_features.filter(F.col("cutoff") == cutoff).select(
        "user_id", "n_recent", "churned", probability
    )


def compute_churn_auc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing."""
    if predictions.select("churned").distinct().count() < 2:
        return None
    labelled = predictions.withColumn("label", F.col("churned").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )


def _build_user_features(
    plays: DataFrame, cutoffs: Sequence[date], recent_days: int, horizon_days: int
) -> DataFrame:
    """Build features and labels for recently active users at each cutoff, in one pass over the plays."""
    daily_counts = plays.groupBy(
        "user_id", F.col("start_time").cast("date").alias("day")
    ).count()
    age_days = F.datediff("cutoff", "day")
    is_past = age_days >= 1
    is_recent = age_days.between(1, recent_days)
    n_recent = sum_where(is_recent, "count")
    tenure = F.max(F.when(is_past, age_days))
    return (
        daily_counts.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            n_recent.alias("n_recent"),
            (F.count_if(age_days.between(1 - horizon_days, 0)) == 0).alias("churned"),
            F.log1p(n_recent).alias("volume"),
            F.log1p(F.count_if(is_recent)).alias("recent_days"),
            F.log1p(F.count_if(age_days.between(1, 7))).alias("last_week_days"),
            F.log(F.min(F.when(is_past, age_days))).alias("silence"),
            F.log(F.count_if(is_past) / (tenure + horizon_days)).alias("regularity"),
            F.log(F.least(tenure, F.lit(2 * recent_days))).alias("tenure"),
        )
        .filter(F.col("n_recent") > 0)
    )
