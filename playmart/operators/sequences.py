"""Window functions that scale to groups of any size.

A plain window sorts a whole group in one task. Here each group is split into buckets by an
expression that is non-decreasing in the sort order, such as a timestamp truncated to the hour. Rows
are sorted within their bucket, and only one or two rows per bucket enter the group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.scratch import ScratchDir


def with_next(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    bucket_by: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``next``: a struct of ``value_cols`` from the next row in the group, or null for the last row.

    ``order_by`` must be unique within a group.
    """
    bucket_window = Window.partitionBy(*group_cols, bucket_by).orderBy(order_by)
    group_window = Window.partitionBy(*group_cols).orderBy(order_by)
    next_values = F.lead(F.struct(*value_cols))
    with_local_next = df.withColumns(
        {
            "next": next_values.over(bucket_window),
            "_opens": F.row_number().over(bucket_window) == 1,
        }
    )
    is_bucket_end = F.col("next").isNull()
    bucket_ends = (
        with_local_next.filter(is_bucket_end | F.col("_opens"))
        .withColumn("_across", next_values.over(group_window))
        .filter(is_bucket_end)
        .select(*df.columns, F.col("_across").alias("next"))
    )
    return (
        with_local_next.filter(~is_bucket_end).drop("_opens").unionByName(bucket_ends)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    bucket_by: Column,
    **measures: Column,
) -> DataFrame:
    """Add the cumulative sum of each measure within its group, including the current row.

    Group columns, buckets and measures must not be null.
    """
    bucketed = df.withColumn("_slice", bucket_by)
    bucket_key = [*group_cols, "_slice"]
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order_by)
        .rowsBetween(*cumulative_frame)
    )
    group_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*cumulative_frame)
    )
    bucket_totals = bucketed.groupBy(*bucket_key).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    preceding_totals = [
        (F.sum(name).over(group_window) - F.col(name)).alias(name) for name in measures
    ]
    bucket_offsets = bucket_totals.select(
        *bucket_key, F.struct(*preceding_totals).alias("_carried")
    )
    running_totals = {
        name: F.col("_carried")[name] + F.sum(measure).over(bucket_window)
        for name, measure in measures.items()
    }
    return (
        bucketed.join(bucket_offsets, bucket_key)
        .withColumns(running_totals)
        .drop("_slice", "_carried")
    )


def with_range_buckets(
    df: DataFrame, order_by: Sequence[str | Column], scratch: ScratchDir
) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal buckets and add the bucket ID as ``_range``.

    The range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return scratch.save(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
