"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions, Spark otherwise averages block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load generates more than the default 100 classes, and a stream reuses them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state grows with the number of users, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "playmart", metastore: bool = True) -> SparkSession:
    """Start a session for command-line use; master and memory are left to ``spark-submit``.

    With ``metastore``, tables are registered in the Hive metastore and persist across runs.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing_keys:
            spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
