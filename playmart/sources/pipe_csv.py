"""Read and write pipe-delimited files, the exchange format for bulk loads.

Files are UTF-8 with a header. Fields that contain a pipe, double quote or line break are enclosed
in double quotes, with embedded quotes escaped by doubling. An empty field is null.
"""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.values import zero_if_null
from playmart.operators.joins import lookup_join
from playmart.scratch import ScratchDir
from playmart.sources.files import Listing, Root, Split, list_tree
from playmart.warehouse.constraints import INTEGER_TYPES
from playmart.warehouse.specs import TableSpec

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_FIELD_PATTERN = r'(?:[^"|]++|"[^"]*+")*+'
_QUOTED_FIELD_PATTERN = r'\A(?:"[^"]*+")++\z'
_VALUE_PATTERNS = {
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
    **dict.fromkeys(INTEGER_TYPES, r"\A[+-]?\d+\z"),
}
# Matches the checksum sidecar files written by Hadoop's local file system.
_CHECKSUM_FILE_PATTERN = r"(?:\A|/)\.[^/]+\.crc\z"


@dataclass(frozen=True)
class StagedFiles:
    """Rows from accepted files and a summary of rejected files.

    ``rows`` has ``file_path``, ``position`` and the table's columns. ``refused`` has each rejected
    ``file_path``, the ``reason`` for its first invalid record, and ``n_bad_records``.
    """

    rows: DataFrame
    refused: DataFrame


def write_export(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Export ``df`` to a new folder. Files are kept small because many readers cannot split them."""
    df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_export(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read trusted files, such as :func:`write_export` output. Any malformed record fails the job."""
    return (
        spark.read.schema(spec.ddl)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_staged(
    root: Root, spec: TableSpec, scratch: ScratchDir, pattern: str = "*"
) -> StagedFiles:
    """Read untrusted plain or gzipped files, mapping fields to the table's columns by position.

    An ``unclosed_quote``, ``field_count`` or ``wrong_type`` error rejects the entire file. Quotes
    that do not enclose a whole field are treated as literal text. A custom parser is used because
    Spark's CSV source silently accepts unclosed quotes and cannot split files with multiline
    fields.
    """
    parsed_df = scratch.save(
        _parse_records(_read_records(list_tree(root, pattern, scratch)), spec)
    )
    rejected_df = (
        parsed_df.filter(F.col("reason").isNotNull())
        .groupBy("file_path")
        .agg(
            F.min_by("reason", "position").alias("reason"),
            F.count("*").alias("n_bad_records"),
        )
    )
    rejected_df = scratch.save(rejected_df)
    accepted_df = lookup_join(
        parsed_df, rejected_df.select("file_path"), "file_path", "left_anti"
    )
    return StagedFiles(
        accepted_df.select("file_path", "position", "row.*"), rejected_df
    )


def _read_records(listing: Listing) -> DataFrame:
    """Return ``(file_path, position, text)`` for each record after the header.

    A file with an unclosed quote produces a single row with null ``text``. A first pass counts the
    quotes in each split to determine, before any lines are joined, whether the split starts inside
    a quoted field and whether its file ends inside one. Record text is never shuffled.
    """
    splits_df = listing.splits().filter(
        ~F.col("location").rlike(_CHECKSUM_FILE_PATTERN)
    )
    columns_ddl = "location string, n_bytes bigint, start bigint, stop bigint, n_quotes bigint, has_text boolean"
    file_window = Window.partitionBy("location")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    state_columns = {
        "is_unclosed": F.sum("n_quotes").over(file_window) % 2 == 1,
        "in_quotes": zero_if_null(F.sum("n_quotes").over(preceding_window)) % 2 == 1,
        "after_header": F.count_if("has_text").over(preceding_window) > 0,
    }
    split_states_df = listing.read(splits_df, _count_quotes, columns_ddl).withColumns(
        state_columns
    )
    records_df = listing.read(
        split_states_df, _read_split_records, "position bigint, text binary"
    )
    return records_df.withColumn("text", F.col("text").cast("string"))


def _count_quotes(split: Split) -> Iterator[Mapping]:
    n_quotes, has_text = 0, False
    for lines in split.lines(split.fields["start"], split.fields["stop"]):
        n_quotes += b"".join(lines).count(b'"')
        has_text = has_text or any(line not in (b"", b"\r") for line in lines)
    split_columns = {
        name: [split.fields[name]] for name in ("location", "n_bytes", "start", "stop")
    }
    yield {**split_columns, "n_quotes": [n_quotes], "has_text": [has_text]}


def _read_split_records(split: Split) -> Iterator[Mapping]:
    position = split.fields["start"]
    if split.fields["is_unclosed"]:
        if position == 0:
            yield {"position": [0], "text": [None]}
        return
    n_to_skip = 0 if split.fields["after_header"] else 1
    for records in filter(None, _iter_raw_records(split)):
        records, n_to_skip = [
            record.removesuffix(b"\r") for record in records[n_to_skip:]
        ], 0
        yield {"position": range(position, position + len(records)), "text": records}
        position += len(records)


def _iter_raw_records(split: Split) -> Iterator[list[bytes]]:
    """Yield chunks of records that start in a split, reading past its end to complete the last record."""
    in_quotes = split.fields["in_quotes"]
    pending_lines = []
    for lines in split.lines(split.fields["start"], split.fields["stop"]):
        records = []
        for line in lines:
            if pending_lines or not (in_quotes or line in (b"", b"\r")):
                pending_lines.append(line)
            in_quotes ^= line.count(b'"') % 2
            if pending_lines and not in_quotes:
                records.append(b"\n".join(pending_lines))
                pending_lines = []
        yield records
    if pending_lines:
        for line in chain.from_iterable(split.lines(split.fields["stop"], None)):
            pending_lines.append(line)
            if line.count(b'"') % 2:
                break
        yield [b"\n".join(pending_lines)]


def _parse_records(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and validate each record against ``spec``, returning ``(file_path, position, reason, row)``."""
    text = F.col("text")
    fields = F.regexp_extract_all(
        F.concat(text, F.lit("|")), F.lit(rf"\G({_FIELD_PATTERN})\|")
    )
    records_df = records_df.withColumn("fields", fields)
    raw_columns = {
        f"_value{i}": _unquote(F.get("fields", i)) for i in range(len(spec.columns))
    }
    records_df = records_df.withColumns(raw_columns)

    reason = F.when(text.isNull(), "unclosed_quote").when(
        F.size("fields") != len(spec.columns), "field_count"
    )
    values = []
    for raw_value, (name, data_type) in zip(
        map(F.col, raw_columns), spec.columns.items()
    ):
        value = raw_value.try_cast(data_type)
        if data_type in _VALUE_PATTERNS:
            value = F.when(raw_value.rlike(_VALUE_PATTERNS[data_type]), value)
        if data_type != "string":
            reason = reason.when(
                raw_value.isNotNull() & value.isNull(), f"wrong_type: {name}"
            )
        values.append(value.alias(name))
    return records_df.select(
        "file_path", "position", reason.alias("reason"), F.struct(*values).alias("row")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN)
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
