"""Publish plays as Parquet partitioned by ``year`` and ``month``, for consumers outside the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import time_literal
from playmart.warehouse.specs import SONGPLAYS


def publish_months(plays_df: DataFrame, root: str) -> None:
    """Overwrite the monthly partitions present in ``plays_df``, leaving other partitions unchanged.

    There are few months, so no shuffle is needed: each task writes its own file per month it holds.
    """
    play_date = F.col("start_time").cast("date")
    output_df = plays_df.withColumns(
        {"year": F.year(play_date), "month": F.month(play_date)}
    )
    writer = output_df.write.partitionBy("year", "month")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(root)


def publish_month(plays_df: DataFrame, root: str, year: int, month: int) -> None:
    """Republish one month of ``plays_df``. The time range filter is pushed down to the input scan."""
    start = time_literal(datetime(year, month, 1))
    end = F.timestamp_add("MONTH", F.lit(1), start)
    publish_months(
        plays_df.filter((F.col("start_time") >= start) & (F.col("start_time") < end)),
        root,
    )


def read_months(spark: SparkSession, root: str) -> DataFrame:
    """Read the published plays. Filters on ``year`` and ``month`` use partition pruning."""
    return spark.read.schema(f"{SONGPLAYS.ddl}, year int, month int").parquet(root)


def summarize_months(published_df: DataFrame) -> DataFrame:
    """Return play, matched play and distinct user counts, plus the time range, for each published month."""
    return published_df.groupBy("year", "month").agg(
        F.count("*").alias("n_plays"),
        F.count("song_id").alias("n_matched"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
