"""Approximate metrics from bounded-size sketches, for when an exact result needs a costly shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import is_finite
from playmart.plans.events import LEVELS, filter_plays
from playmart.warehouse.specs import TableSpec

LISTENER_SKETCHES = TableSpec(
    "listener_sketches",
    {
        "artist_id": "string",
        "period": "string",
        "n_plays": "bigint",
        "sketch": "binary",
    },
    key=("artist_id", "period"),
)

# Per-task sketches are merged into this many groups before the final, single-task merge.
_MERGE_GROUPS = 256
# One task merges all quantile summaries of a level, so their number must not grow with the input.
_MAX_QUANTILE_SUMMARIES = 16_384


def build_listener_sketches(plays: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and month (default: 4 KB, 1.2% error)."""
    day = F.col("start_time").cast("date")
    return (
        plays.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.count("*").alias("n_plays"),
            F.hll_sketch_agg("user_id", log2_buckets).alias("sketch"),
        )
        .withColumn("period", F.format_string("%04d-%02d", "year", "month"))
        .select(*LISTENER_SKETCHES.names)
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist from sketches, monthly and overall (period ``all``)."""
    overall = sketches.groupBy("artist_id").agg(
        F.lit("all").alias("period"),
        F.sum("n_plays").alias("n_plays"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    n_listeners = F.least(F.hll_sketch_estimate("sketch"), "n_plays").alias(
        "n_listeners"
    )
    return sketches.unionByName(overall).select(
        "artist_id", "period", "n_plays", n_listeners
    )


def find_frequent_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the raw ``(artist, song)`` pairs with at least ``min_share`` of the logged plays.

    Each task builds one frequent-items sketch, and only the sketches are shuffled. The count error
    is under ``min_share / 4`` of all plays, so no pair below ``min_share / 2`` is reported.
    """
    capacity = round(16 / min_share)
    max_results = round(2 / min_share)
    pairs = filter_plays(events).filter("artist IS NOT NULL AND song IS NOT NULL")
    pairs = pairs.select(
        F.to_json(F.array("artist", "song")).alias("pair"),
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
    )
    partial_sketches = pairs.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(pair, {capacity})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so empty input returns no rows; a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    frequent_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results}))", "n_total"
    )
    pair = F.from_json("item", "array<string>")
    return frequent_items.filter(
        F.col("count") >= F.col("n_total") * (0.75 * min_share)
    ).select(
        pair[0].alias("artist"),
        pair[1].alias("song"),
        F.col("count").alias("n_estimate"),
        "n_total",
    )


def length_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate played track length percentiles per level, with rank error at most 1/``accuracy``."""
    plays = filter_plays(events).filter(
        F.col("level").isin(*LEVELS) & is_finite(F.col("length"))
    )
    quantiles = F.percentile_approx("length", [p / 100 for p in percentiles], accuracy)
    summaries = (
        plays.select("level", "length")
        .coalesce(_MAX_QUANTILE_SUMMARIES)
        .groupBy("level")
        .agg(quantiles.alias("length_seconds"), F.count("*").alias("n_plays"))
        .withColumn("percentile", F.lit(list(percentiles)))
    )
    return summaries.select(
        "level", F.inline(F.arrays_zip("percentile", "length_seconds")), "n_plays"
    )
