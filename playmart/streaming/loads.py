"""Run the batch loads incrementally as JSON files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.plans.loads import load_files
from playmart.plans.star import BULK, LoadMode
from playmart.scratch import ScratchDir
from playmart.sources.files import Root, list_tree
from playmart.sources.json_lines import JSON_FILES
from playmart.streaming.runner import Schedule
from playmart.warehouse.store import Warehouse


def stream_file_tree(
    warehouse: Warehouse,
    dataset: str,
    root: Root,
    schedule: Schedule,
    mode: LoadMode = BULK,
) -> StreamingQuery:
    """Incrementally load new ``song`` or ``log`` files under ``root`` into the warehouse.

    Spark's streaming file source skips some file names and tracks every path on the driver.
    Instead, each micro-batch runs a distributed listing, loads the files missing from a manifest in
    the checkpoint directory, and then adds them to it. A failure between the last two steps repeats
    the load, which is idempotent.

    The result matches a single batch load, provided that files arrive complete and in path order.
    Otherwise, duplicate keys are resolved in favor of the file that arrived first.
    """
    spark = warehouse.spark
    manifest_path = f"{schedule.checkpoint}/loaded_files"
    spark.range(0).selectExpr("'' AS location").write.mode("ignore").parquet(
        manifest_path
    )

    def load_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            loaded_df = spark.read.schema("location string").parquet(manifest_path)
            new_listing = list_tree(root, JSON_FILES, scratch).without(
                loaded_df, scratch
            )
            if new_listing.n_files:
                load_files(warehouse, {dataset: new_listing}, mode)
                new_listing.files.select("location").write.mode("append").parquet(
                    manifest_path
                )

    trigger_stream_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return schedule.start(trigger_stream_df, load_new_files)
