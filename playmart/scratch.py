"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return context.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory under the shared checkpoint root.

    As a context manager, it is deleted on exit. Otherwise it persists until the application
    ends, so that lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{get_checkpoint_root(spark)}/playmart-{uuid.uuid4().hex}"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._saved: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def path(self, prefix: str) -> str:
        """Return a new, unique path inside the directory."""
        return f"{self.folder}/{prefix}-{uuid.uuid4().hex[:12]}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back, truncating lineage."""
        path = self.path("rows")
        rows.write.parquet(path)
        saved = self.spark.read.schema(rows.schema).parquet(path)
        self._saved[saved] = path
        return saved

    def keep_only(self, *retained: DataFrame) -> None:
        """Delete the files of all DataFrames returned by :meth:`save`, except ``retained``."""
        for saved in set(self._saved) - set(retained):
            self._files.delete(
                self.spark._jvm.org.apache.hadoop.fs.Path(self._saved.pop(saved)), True
            )

    def save_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` with :meth:`save` and compute global aggregates in the same pass."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.save(rows.observe(observation, *metrics)), observation.get
