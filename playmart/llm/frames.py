"""DataFrame utilities shared across operators."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.scratch import ScratchDir
from playmart.session import with_defaults

MAX_BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 16 << 20
_LOW_FOOTPRINT_CONF = {
    # By default, Spark keeps shuffle files until their plan is garbage-collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Cap the batch size, since the JVM and Python hold several copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings that reduce disk and memory usage, unless already set on the session."""
    return with_defaults(spark, _LOW_FOOTPRINT_CONF)


class Workspace(ScratchDir):
    """Scratch space for corpus-scale steps that compresses output and cleans up shuffle files after each step."""

    def save(self, rows: DataFrame) -> DataFrame:
        with low_footprint_conf(self.spark):
            return super().save(rows)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table with the same settings as :class:`Workspace` and read it back."""
    with low_footprint_conf(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_if_absent(
    spark: SparkSession, folder: str, name: str, make: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table ``name`` from ``folder``, calling ``make`` to create it only if it does not exist.

    The table is written to a staging path and then renamed, so partial output is never read as complete.
    """
    table_path, staging_path = (
        spark._jvm.org.apache.hadoop.fs.Path(folder, child)
        for child in (name, f"{name}.unfinished-{uuid.uuid4().hex}")
    )
    fs = table_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(table_path):
        write_table(make(), staging_path.toString())
        if not fs.rename(staging_path, table_path):
            raise OSError(f"Cannot rename {staging_path.toString()} to {name}.")
    return spark.read.parquet(table_path.toString())


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and treating null text as empty."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def filter_documents_by_id(
    docs: DataFrame, selected_ids: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``selected_ids``, preserving the schema.

    If ``once`` is set, deduplicate on id and text; duplicate ids must then also repeat in ``selected_ids``.
    """
    ids, metrics = Workspace(docs.sparkSession).save_and_measure(
        selected_ids.groupBy(F.col("doc_id").alias("chosen_id")).count(),
        n_ids=F.count("*"),
        n_rows=F.sum("count"),
    )
    ids = broadcast_if_small(ids.select("chosen_id"), metrics["n_ids"])
    filtered_docs = docs.join(ids, docs["doc_id"] == ids["chosen_id"], "left_semi")
    has_duplicates = (metrics["n_rows"] or 0) > metrics["n_ids"]
    return (
        filtered_docs.dropDuplicates(["doc_id", "text"])
        if once and has_duplicates
        else filtered_docs
    )


def broadcast_if_small(numbers: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow numeric table if small, to avoid shuffling text; otherwise hint a shuffle hash join.

    Uses the row count because Spark's file-size estimate is unreliable for such tables.
    """
    return numbers.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "shuffle_hash")


def deterministic_uniform(*cols: Column | str, seed: int) -> Column:
    """Hash ``cols`` to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / 2**52


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, within: str | None = None
) -> DataFrame:
    """Add zero-based row numbers by ``order``, restarting per value of the low-cardinality column ``within``.

    Each task sorts and counts one range partition, so no task has to process an entire group. Only one
    offset per partition and group is broadcast. ``rows`` is scanned twice, once to sample the range bounds.
    """
    sort_keys = [within, *order] if within else order
    indexed = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            F.struct("*").alias("row"),
            (F.col(within) if within else F.lit(0)).alias("group"),
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("counter"),
        )
    )
    indexed = Workspace(rows.sparkSession).save(indexed)
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("n_rows")
    offsets = (
        indexed.groupBy("group", "range")
        .agg(F.count("*").alias("n_rows"), F.min("counter").alias("first"))
        .select("group", "range", (n_preceding - F.col("first")).alias("offset"))
    )
    row_number = F.col("counter") + F.col("offset")
    return indexed.join(F.broadcast(offsets), ["group", "range"]).select(
        "row.*", row_number.alias(name)
    )
