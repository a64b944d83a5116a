"""Listener segmentation by time-of-day listening patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import ScratchDir
from playmart.session import run_in_parallel
from playmart.warehouse.specs import TableSpec

# Six-hour buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    {"segment": "int", **dict.fromkeys(DAY_PARTS, "double"), "n_users": "bigint"},
    key=("segment",),
)


def segment_listeners(plays: DataFrame, k: int = 4, n_starts: int = 4) -> DataFrame:
    """Return each user's share of plays per day part and a ``segment`` assigned by k-means.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_starts`` runs is used.
    """
    day_part = F.floor(F.hour("start_time") / 6)
    shares = [
        (F.count_if(day_part == i) / F.count("*")).alias(name)
        for i, name in enumerate(DAY_PARTS)
    ]
    user_shares = ScratchDir(plays.sparkSession).save(
        plays.groupBy("user_id").agg(*shares)
    )
    if user_shares.isEmpty():
        return user_shares.withColumn("segment", F.lit(0))
    features = VectorAssembler(
        inputCols=list(DAY_PARTS), outputCol="features"
    ).transform(user_shares)
    # The default solver fails if there are fewer than k distinct points.
    k_means = partial(
        KMeans, k=k, solver="row", maxIter=60, tol=1e-3, predictionCol="segment"
    )
    fit_jobs = {
        f"seed {seed}": partial(k_means(seed=seed).fit, features)
        for seed in range(n_starts)
    }
    models = run_in_parallel(plays.sparkSession, fit_jobs)
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def compute_segment_centres(segments: DataFrame) -> DataFrame:
    """Return the mean day-part shares and the user count of each segment."""
    means = [F.avg(name).alias(name) for name in DAY_PARTS]
    return segments.groupBy("segment").agg(*means, F.count("*").alias("n_users"))
