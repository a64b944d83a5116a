"""Read directory trees of text files line by line, tracking each line's position in its file.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and fail
on names containing a colon. Loads must not miss files, so tasks list and read the tree through
Arrow file systems. Large files are split across tasks, and an unreadable file fails the job.
"""

import gzip
import io
import math
import os
import posixpath
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.text import is_blank
from playmart.functions.values import zero_if_null
from playmart.operators.rows import union_batches
from playmart.scratch import ScratchDir

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Broadcast threshold for the split offsets table, enough for about 100 TB of logs.
MAX_BROADCAST_BYTES = 128 * 2**20
# Maximum number of folders one task lists. Any others it discovers are deferred to later tasks.
FOLDERS_PER_TASK = 2000

# Opening a file takes about as long as reading this many bytes.
_OPEN_COST = 16 * 2**10
_BLOCK_BYTES = 8 * 2**20
_MIN_TASK_BYTES = 2**20
_MAX_TASK_BYTES = 128 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_LISTING_SCHEMA = pa.schema([("location", pa.string()), ("n_bytes", pa.int64())])


@dataclass(frozen=True)
class FileTree:
    """A directory tree or single file, with files identified by their relative paths."""

    root: str

    def name_files(self, entries_df: DataFrame) -> DataFrame:
        """Add the logical ``file_path`` and ``part`` number for each physical ``location``."""
        return entries_df.withColumns(
            {"file_path": F.col("location"), "part": F.lit(0).cast("bigint")}
        )


Root = str | FileTree


class Split(NamedTuple):
    """An input split: a file and the metadata row that describes one of its byte ranges."""

    files: fs.FileSystem
    path: str
    fields: Mapping

    def lines(self, start: int, stop: int | None) -> Iterator[list[bytes]]:
        """Yield chunks of lines that begin in byte range ``[start, stop)``, or up to EOF if ``stop`` is None."""
        limit = math.inf if stop is None else stop
        try:
            with io.BufferedReader(self.files.open_input_file(self.path), 2**16) as raw:
                is_gzipped = self.path.endswith(".gz") and raw.peek(2).startswith(
                    _GZIP_MAGIC
                )
                file = gzip.GzipFile(fileobj=raw) if is_gzipped else raw
                if start:
                    file.seek(start - 1)
                    file.readline()
                while file.tell() < limit and (
                    block := file.read(min(_BLOCK_BYTES, limit - file.tell()))
                ):
                    block += b"" if block.endswith(b"\n") else file.readline()
                    yield block.removesuffix(b"\n").split(b"\n")
        except Exception as error:
            raise OSError(f"Cannot read {self.path}: {error}") from error


@dataclass(frozen=True)
class Listing:
    """Files under ``root`` as ``(location, n_bytes, file_path, part)``, with their estimated read cost."""

    root: str
    files: DataFrame
    n_files: int
    cost: int

    def paths(self) -> DataFrame:
        return self.files.select("file_path").distinct()

    def without(self, excluded_df: DataFrame, scratch: ScratchDir) -> "Listing":
        """Return a listing of the files whose ``location`` is not in ``excluded_df``."""
        remaining_df, totals = scratch.save_and_measure(
            self.files.join(excluded_df, "location", "left_anti"),
            **_listing_aggregates(),
        )
        return Listing(self.root, remaining_df, **totals)

    def splits(self) -> DataFrame:
        """Split the files into byte ranges from ``start`` to ``stop``. Gzipped files are not split."""
        size = F.col("n_bytes")
        is_unsplittable = F.col("location").endswith(".gz")
        max_offset = F.when(is_unsplittable, 0).otherwise(
            F.greatest(size - 1, F.lit(0))
        )
        starts = F.explode(F.sequence(F.lit(0), max_offset, F.lit(self._split_bytes())))
        stop = F.col("start") + self._split_bytes()
        return self.files.withColumn("start", starts).withColumn(
            "stop", F.when(stop <= max_offset, stop)
        )

    def read(
        self,
        splits_df: DataFrame,
        reader: Callable[[Split], Iterable[Mapping]],
        columns_ddl: str,
    ) -> DataFrame:
        """Apply ``reader`` to the splits in parallel, returning ``file_path`` and the ``columns_ddl`` columns.

        ``reader`` yields a split's rows in chunks, each mapping column names to lists of values.
        """
        root = self.root
        schema = StructType.fromDDL(f"file_path string, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_dir, _ = _resolve_root(root)
            buffer, estimated_bytes = {name: [] for name in arrow_schema.names}, 0
            for fields in (fields for batch in batches for fields in batch.to_pylist()):
                for chunk in reader(
                    Split(
                        file_system,
                        posixpath.join(base_dir, fields["location"]),
                        fields,
                    )
                ):
                    for name, values in chunk.items():
                        buffer[name] += values
                    buffer["file_path"] += [fields["file_path"]] * len(values)
                    estimated_bytes += fields["n_bytes"] + 1
                    if estimated_bytes >= _BLOCK_BYTES:
                        yield pa.record_batch(buffer, schema=arrow_schema)
                        buffer, estimated_bytes = {name: [] for name in buffer}, 0
            yield pa.record_batch(buffer, schema=arrow_schema)

        n_cores = splits_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            min(n_cores, self.cost // _MIN_TASK_BYTES), self.cost // _MAX_TASK_BYTES + 1
        )
        return splits_df.repartition(n_partitions).mapInArrow(read_splits, schema)

    def lines(self) -> DataFrame:
        """Return ``(file_path, split, body, split_row)`` per line, as input for :func:`add_line_numbers`."""

        def read_split_lines(split: Split) -> Iterator[Mapping]:
            row_offset = 0
            for lines in split.lines(split.fields["start"], split.fields["stop"]):
                split_columns = {
                    name: [split.fields[name]] * len(lines)
                    for name in ("part", "start")
                }
                yield {
                    **split_columns,
                    "body": lines,
                    "split_row": range(row_offset, row_offset + len(lines)),
                }
                row_offset += len(lines)

        lines_df = self.read(
            self.splits(),
            read_split_lines,
            "part bigint, start bigint, body binary, split_row bigint",
        )
        split = F.struct("part", "start").alias("split")
        return lines_df.select(
            "file_path", split, F.col("body").cast("string"), "split_row"
        )

    def _split_bytes(self) -> int:
        """Return the configured split size, reduced if cores would otherwise idle, as Spark's sources do."""
        spark = self.files.sparkSession
        bytes_per_core = max(
            self.cost // spark.sparkContext.defaultParallelism, _MIN_TASK_BYTES
        )
        return min(
            bytes_per_core,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URL, using the cluster's default file system if it has no scheme."""
    if ":/" in path and urlparse(path).scheme:
        return path
    default_fs = spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()
    )
    working_dir = urlparse(default_fs.getWorkingDirectory().toString())
    return f"{working_dir.scheme}://{working_dir.netloc}{posixpath.join(working_dir.path, path)}"


def resolve_file_system(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URL to an Arrow file system and a path within it."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(), posixpath.normpath(
            "/" + url.removeprefix("file:").lstrip("/")
        )
    return fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def list_tree(
    root: Root,
    pattern: str,
    scratch: ScratchDir,
    folders_per_task: int = FOLDERS_PER_TASK,
) -> Listing:
    """Recursively list files whose names match ``pattern``. Directory symlinks are not followed."""
    tree = FileTree(root) if isinstance(root, str) else root
    url = qualified(scratch.spark, tree.root)
    is_folder = F.col("n_bytes").isNull()

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = [
            folder for batch in batches for folder in batch["location"].to_pylist()
        ]
        entries = list(_walk(url, pattern, folders, folders_per_task))
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_LISTING_SCHEMA))
        )

    pending_df = scratch.spark.range(1, numPartitions=1).select(
        F.lit("").alias("location")
    )
    file_dfs, totals = [], Counter()
    while True:
        entries_df = tree.name_files(
            pending_df.mapInArrow(list_entries, "location string, n_bytes bigint")
        )
        entries_df, metrics = scratch.save_and_measure(
            entries_df, n_left=F.count_if(is_folder), **_listing_aggregates()
        )
        n_pending = metrics.pop("n_left")
        file_dfs.append(entries_df.where(~is_folder))
        totals.update(metrics)
        if not n_pending:
            return Listing(url, union_batches(file_dfs), **totals)
        n_cores = scratch.spark.sparkContext.defaultParallelism
        pending_df = entries_df.where(is_folder).repartition(
            n_cores + 2 * n_pending // folders_per_task
        )


def read_lines(spark: SparkSession, root: Root, pattern: str) -> DataFrame:
    """Return :meth:`Listing.lines` for the files under ``root`` that match ``pattern``."""
    return list_tree(root, pattern, ScratchDir(spark)).lines()


def add_line_numbers(
    lines_df: DataFrame,
    scratch: ScratchDir,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``lines_df`` and add a 1-based ``line_no`` per file. The input must include every line.

    To avoid sorting the lines, each split's offset is derived from the line counts of preceding splits.
    """
    has_multiple_splits = (
        F.count_if(F.col("split.part") != 0) + F.count_if(F.col("split.start") != 0) > 0
    )
    lines_df, metrics = scratch.save_and_measure(
        lines_df, is_continued=has_multiple_splits
    )
    if not metrics["is_continued"]:
        return lines_df.withColumn("line_no", F.col("split_row") + 1).drop(
            "split", "split_row"
        )
    split_key = ["file_path", "split"]
    line_offset = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - F.col("count")
    offsets_df, metrics = scratch.save_and_measure(
        lines_df.groupBy(*split_key)
        .count()
        .select(*split_key, line_offset.alias("_n_before")),
        n_bytes=F.sum(F.octet_length("file_path") + 96),
    )
    can_broadcast = metrics["n_bytes"] <= max_broadcast_bytes
    numbered_df = (
        lines_df.join(
            F.broadcast(offsets_df) if can_broadcast else offsets_df, split_key, "left"
        )
        .withColumn("line_no", F.col("_n_before") + F.col("split_row") + 1)
        .drop("split", "split_row", "_n_before")
    )
    # Materialize a shuffle join, which is too expensive to recompute for each consumer.
    return numbered_df if can_broadcast else scratch.save(numbered_df)


def count_records(listing: Listing) -> DataFrame:
    """Return ``(file_path, n_records, n_files)``: non-blank lines per file and the total file count."""
    lines_df = (
        listing.lines()
        .select("file_path", "body")
        .unionByName(listing.files.select("file_path"), True)
    )
    counts_df = lines_df.groupBy("file_path").agg(
        F.count_if(~is_blank(F.col("body"))).alias("n_records")
    )
    counts_df, metrics = ScratchDir(lines_df.sparkSession).save_and_measure(
        counts_df, n_files=F.count("*")
    )
    return counts_df.withColumn("n_files", F.lit(metrics["n_files"]).cast("bigint"))


def _listing_aggregates() -> dict[str, Column]:
    size = F.col("n_bytes")
    return {
        "n_files": F.count(F.when(F.col("part") == 0, size)),
        "cost": zero_if_null(F.sum(size + _OPEN_COST)),
    }


def _resolve_root(url: str) -> tuple[fs.FileSystem, str, fs.FileInfo]:
    """Return the root's file system, the base directory for relative locations, and its file info."""
    file_system, path = resolve_file_system(url)
    root_info = file_system.get_file_info(path)
    return (
        file_system,
        posixpath.dirname(path) if root_info.is_file else path,
        root_info,
    )


def _walk(
    url: str, pattern: str, folders: list[str], max_folders: int
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for matching files, then ``(path, None)`` for folders beyond ``max_folders``."""
    file_system, base_dir, root_info = _resolve_root(url)
    if root_info.is_file:
        if fnmatchcase(root_info.base_name, pattern):
            yield root_info.base_name, root_info.size
        return
    for n_listed, folder in enumerate(folders):
        if n_listed >= max_folders:
            yield folder, None
            continue
        for name, n_bytes in _entries(file_system, posixpath.join(base_dir, folder)):
            if n_bytes is None:
                folders.append(posixpath.join(folder, name))
            elif fnmatchcase(name, pattern):
                yield posixpath.join(folder, name), n_bytes


def _entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each entry in a folder. The size is None for subfolders."""
    if not isinstance(file_system, fs.LocalFileSystem):
        for entry in file_system.get_file_info(fs.FileSelector(folder)):
            yield entry.base_name, entry.size if entry.is_file else None
        return
    # Use os.scandir because Arrow follows symlink cycles and skips broken symlinks instead of failing.
    for entry in os.scandir(folder):
        if entry.is_dir(follow_symlinks=False):
            yield entry.name, None
        elif not entry.is_dir():
            yield entry.name, entry.stat().st_size if entry.is_file() else 0
