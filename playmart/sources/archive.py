"""Restore a directory tree from an archive table so that historical batches can be reloaded.

Raw batches consist of millions of small files, which are cheaper to store as table rows: either
one row per line, ``(file_path, line_no, body)``, or one per file, ``(file_path, body)``.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import zero_if_null
from playmart.session import get_shuffle_partitions
from playmart.sources.files import FileTree, resolve_file_system, qualified

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESERVED_MARKER = "%%"
_PART_PREFIX = rf"{_RESERVED_MARKER}part(-?\d+)-"
_IN_PROGRESS_PREFIX = f"{_RESERVED_MARKER}unfinished-"
# Invalid in a path under the root: a null character, or a segment that is empty, "." or "..".
_INVALID_PATH_PATTERN = r"\x00|(?<![^/])/|/\Z|(?<![^/])\.(?=\.?(?:/|\Z))"


class RestoredTree(FileTree):
    """A file tree that maps escaped paths and part files back to their original archived paths."""

    def name_files(self, entries_df: DataFrame) -> DataFrame:
        location = F.col("location")
        escaped_path = F.regexp_replace(location, _PART_PREFIX, "")
        url_encoded = F.replace(
            F.replace(escaped_path, F.lit(_RESERVED_MARKER), F.lit("%")),
            F.lit("+"),
            F.lit("%2B"),
        )
        path_columns = {
            "file_path": F.when(
                escaped_path.contains(_RESERVED_MARKER), F.url_decode(url_encoded)
            ).otherwise(escaped_path),
            "part": zero_if_null(
                F.regexp_extract(location, _PART_PREFIX, 1).try_cast("bigint")
            ),
        }
        return entries_df.filter(~location.contains(_IN_PROGRESS_PREFIX)).withColumns(
            path_columns
        )


def restore_tree(
    archive_df: DataFrame, root: str, lines_per_part: int = 100_000
) -> RestoredTree:
    """Write the archived files to their original paths under ``root``.

    Spark's writers cannot set file names, so tasks write the files through Arrow. Each file is
    written under a temporary name and renamed on completion, which makes task retries idempotent.

    The ``%%`` marker has two uses in file names, both reversed when the returned tree is read.
    It escapes unsafe characters to prevent path traversal, and it prefixes the additional parts
    of a large file written by several tasks: ``%%part1-<name>`` and so on.
    """
    if "line_no" in archive_df.columns:
        archive_df = archive_df.withColumn("body", F.concat("body", F.lit("\n")))
    else:
        archive_df = archive_df.withColumn("line_no", F.lit(1))
    # File creation overhead dominates for small files, so do not base the partition count on data size.
    spark = archive_df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    write_df = (
        archive_df.withColumn("part", F.floor((F.col("line_no") - 1) / lines_per_part))
        .repartition(n_partitions, "file_path", "part")
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "part", "body")
        .mapInArrow(partial(_write_files, qualified(spark, root)), "file_path string")
    )
    write_df.write.format("noop").mode("append").save()
    return RestoredTree(root)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_dir = resolve_file_system(root)
    file_system.create_dir(base_dir)
    chunks = (chunk for batch in batches for chunk in _iter_file_chunks(batch))
    for (path, part), file_chunks in groupby(chunks, key=itemgetter(0, 1)):
        if re.search(f"{_INVALID_PATH_PATTERN}|{_RESERVED_MARKER}", path):
            path = re.sub(
                f"{_INVALID_PATH_PATTERN}|%",
                lambda match: f"{_RESERVED_MARKER}{ord(match[0]):02X}",
                path,
            )
        folder, name = posixpath.split(posixpath.join(base_dir, path))
        temp_path = f"{folder}/{_IN_PROGRESS_PREFIX}{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for *_, content in file_chunks:
                file.write(content)
        file_system.move(
            temp_path,
            (
                f"{folder}/{_RESERVED_MARKER}part{part}-{name}"
                if part
                else f"{folder}/{name}"
            ),
        )
    yield from ()


def _iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield the path, part and zero-copy content buffer for consecutive rows of the same file part."""
    paths = batch["file_path"]
    parts = batch["part"]
    bodies = batch["body"].cast(pa.large_binary())
    is_boundary = pc.or_(
        pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(parts[1:], parts[:-1])
    )
    _, offsets_buffer, data_buffer = bodies.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[bodies.offset :]
    for start, stop in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
        yield paths[start].as_py(), parts[start].as_py(), data_buffer[
            offsets[start] : offsets[stop]
        ]
