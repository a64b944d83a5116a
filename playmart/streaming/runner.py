"""Helpers for starting streaming queries and replaying historical data."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_BOUNDS_SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is set, e.g. to ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available input and terminates. A restart resumes from ``checkpoint``.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()


def split_into_batches(
    df: DataFrame, split_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of the non-null ``split_col`` for replay.

    Every row belongs to exactly one batch. Range boundaries come from a small sample of the
    distinct values, so some batches are empty if there are too few distinct values.
    """
    distinct_df = df.select(split_col.alias("value")).distinct()
    sample = sorted(
        row.value
        for row in distinct_df.orderBy(F.xxhash64("value")).take(_BOUNDS_SAMPLE_SIZE)
    )
    if not sample:
        return [df] * num_batches
    split_conditions = [
        split_col >= sample[len(sample) * i // num_batches]
        for i in range(1, num_batches)
    ]
    bound_conditions = [F.lit(True), *split_conditions, F.lit(False)]
    return [
        df.filter(gte_lower & ~gte_upper)
        for gte_lower, gte_upper in pairwise(bound_conditions)
    ]
