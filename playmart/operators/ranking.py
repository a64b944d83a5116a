"""Ranking by a numeric measure in descending order.

Ties are broken by ``tiebreakers``, ascending with nulls last, so ranks are unique. Every function
adds a 1-based integer ``rank`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.sequences import with_range_buckets, with_running_totals
from playmart.scratch import ScratchDir


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the global top ``k`` rows in rank order. Each task emits only its local top ``k``."""
    order_by = _ranking_order(measure, tiebreakers)
    entry = F.struct(
        F.struct(*order_by).alias("place"), F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries.row").alias("index", "row")).select(
        (F.col("index") + 1).alias("rank"), "row.*"
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so even the largest
    group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_ranking_order(measure, tiebreakers))
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def rank_all(
    df: DataFrame, group_cols: Sequence[str], measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Rank every row within its group, or globally if ``group_cols`` is empty.

    Large groups are range-partitioned across tasks.
    """
    order_by = _ranking_order(measure, tiebreakers)
    bucketed = with_range_buckets(
        df, [*group_cols, *order_by], ScratchDir(df.sparkSession)
    )
    ranked = with_running_totals(
        bucketed, group_cols, order_by, F.col("_range"), rank=F.lit(1)
    )
    return ranked.select(*df.columns, F.col("rank").cast("int"))


def _ranking_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    order_by = [F.isnull(measure), F.negative(measure)]
    for name in tiebreakers:
        order_by += [F.isnull(name), F.col(name)]
    return order_by
