"""Read directory trees of JSON Lines files with an explicit schema.

Lines are read as text and parsed with ``from_json``. Spark's JSON file source is too permissive
for ingestion: it accepts arrays as records, ignores trailing content after an object, and cannot
report which line or field was invalid.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from playmart.functions.text import is_blank
from playmart.operators.rows import with_columns_evaluated_once
from playmart.schemas import LINEAGE_COLUMNS
from playmart.scratch import ScratchDir
from playmart.sources.files import (
    Listing,
    Root,
    list_tree,
    add_line_numbers,
    read_lines,
)

JSON_FILES = "*.json"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_MARKER = "="
_JSON_TYPE_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


@dataclass(frozen=True)
class ParsedBatch:
    """Parsed files, materialized so that several tables can be loaded from one pass over the JSON."""

    records: DataFrame
    bad_lines: DataFrame
    n_files: int


@dataclass(frozen=True)
class TransformReport:
    """The number of input files and the lines that failed to parse."""

    n_files: int
    bad_lines: DataFrame


def read_json_tree(
    spark: SparkSession, root: Root, schema: StructType, strict: bool = False
) -> DataFrame:
    """Read valid records under ``root`` as ``file_path`` and the schema's fields, with lowercase names.

    Invalid lines are dropped. With ``strict``, the first one fails the job and reports its file.
    """
    parsed_df = parse_lines(read_lines(spark, root, JSON_FILES), schema, strict)
    return select_valid_records(parsed_df, schema, ["file_path"])


def stage_delivery(
    files: Listing, schema: StructType, scratch: ScratchDir, strict: bool = False
) -> ParsedBatch:
    """Eagerly parse the files and add line numbers. The result is valid until ``scratch`` is cleaned up."""
    parsed_df = add_line_numbers(parse_lines(files.lines(), schema, strict), scratch)
    return ParsedBatch(
        select_valid_records(parsed_df, schema), bad_lines(parsed_df), files.n_files
    )


def transform_tree(
    spark: SparkSession,
    root: Root,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    output_path: str,
    strict: bool = False,
) -> TransformReport:
    """Apply ``transform`` to the records under ``root`` and write the result to a new Parquet folder.

    Invalid lines are quarantined in ``<output_path>-bad-lines``. With ``strict``, the first one
    fails the job before any output is written.
    """
    quarantine_path = f"{output_path.rstrip('/')}-bad-lines"
    with ScratchDir(spark) as scratch:
        batch = stage_delivery(
            list_tree(root, JSON_FILES, scratch), schema, scratch, strict
        )
        batch.records.drop("line_no").transform(transform).write.parquet(output_path)
        batch.bad_lines.write.parquet(quarantine_path)
    return TransformReport(batch.n_files, spark.read.parquet(quarantine_path))


def parse_lines(
    lines_df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse JSON lines, setting ``record`` for valid lines and ``reason`` and ``bad_field`` for invalid ones.

    ``reason`` is ``not_object`` or ``wrong_type``. Only invalid lines keep their ``body``; blank
    lines have neither a record nor a reason. A byte-order mark is not JSON, so it invalidates its
    line. Numbers in string fields are normalized, so ``1.50`` becomes ``1.5``. A line is reparsed
    only if the first pass flags it as corrupt.
    """
    body = F.col("body")
    record = F.col("record")
    tokens = F.col("_tokens")
    non_string_fields = sorted(
        (f for f in schema if f.dataType != StringType()), key=lambda f: f.name
    )
    token_fields = [
        StructField(_STRING_MARKER + field.name, StringType())
        for field in non_string_fields
    ]
    second_pass = F.when(
        record[_CORRUPT_RECORD_COLUMN].isNotNull(),
        _parse_json(_mark_strings(body), token_fields),
    )
    first_pass = {
        "record": _parse_json(body, schema.fields),
        "_is_blank": is_blank(body),
    }
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines_df, first_pass), {"_tokens": second_pass}
    )

    type_mismatches = [
        F.when(_has_type_mismatch(field, record, tokens), field.name)
        for field in non_string_fields
    ]
    bad_field = F.coalesce(*type_mismatches, F.lit(None).cast("string"))
    reason_expr = (
        F.when(F.col("_is_blank"), None)
        .when(
            record.isNull()
            | tokens[_CORRUPT_RECORD_COLUMN].isNotNull()
            | _has_trailing_content(body),
            "not_object",
        )
        .when(tokens.isNotNull() & bad_field.isNotNull(), "wrong_type")
    )
    if strict:
        message = F.format_string("Bad line (%s) in file %s", reason_expr, "file_path")
        reason_expr = F.when(reason_expr.isNotNull(), F.raise_error(message)).cast(
            "string"
        )
    reason = F.col("reason")
    output_columns = {
        "record": F.when(
            reason.isNull() & ~F.col("_is_blank"),
            record.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
        "bad_field": F.when(reason == "wrong_type", bad_field),
        "body": F.when(reason.isNotNull(), body),
    }
    validated_df = with_columns_evaluated_once(parsed_df, {"reason": reason_expr})
    return validated_df.withColumns(output_columns).drop("_tokens", "_is_blank")


def select_valid_records(
    parsed_df: DataFrame,
    schema: StructType,
    lineage_columns: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Return valid records from :func:`parse_lines` output, with lineage columns and lowercase field names."""
    valid_df = parsed_df.filter(F.col("record").isNotNull()).select(
        *lineage_columns, "record.*"
    )
    return valid_df.toDF(*lineage_columns, *[name.lower() for name in schema.names])


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines and their error details from line-numbered :func:`parse_lines` output."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *LINEAGE_COLUMNS, "reason", "bad_field", "body"
    )


def count_shapes(lines_df: DataFrame) -> DataFrame:
    """Count lines that contain a single JSON object, as ``n_lines`` per ``file_path`` and record shape.

    A shape consists of two arrays: the ``names`` and JSON types (``kinds``) of the top-level fields
    in source order, including duplicate names. The same shape may appear in several rows.
    """
    body, parsed = F.col("body"), F.col("parsed")
    wrapped_json = F.concat(F.lit('{"fields":'), _mark_strings(body), F.lit("}"))
    parse_expr = _parse_json(
        wrapped_json, [StructField("fields", MapType(StringType(), StringType()))]
    )
    objects_df = with_columns_evaluated_once(
        lines_df.filter(~_has_trailing_content(body)), {"parsed": parse_expr}
    )
    objects_df = objects_df.filter(
        parsed[_CORRUPT_RECORD_COLUMN].isNull() & parsed["fields"].isNotNull()
    )
    prefixes = F.transform(
        F.map_values(parsed["fields"]), lambda token: F.left(token, F.lit(1))
    )
    shape_columns = [
        F.map_keys(parsed["fields"]).alias("marked_names"),
        prefixes.alias("initials"),
    ]
    return (
        objects_df.groupBy("file_path", *shape_columns)
        .agg(F.count("*").alias("n_lines"))
        .withColumn(
            "names", F.transform("marked_names", lambda name: F.substr(name, F.lit(2)))
        )
        .withColumn("kinds", F.transform("initials", _infer_json_type))
        .drop("marked_names", "initials")
    )


def _parse_json(text: Column, fields: list[StructField]) -> Column:
    return F.from_json(
        text,
        StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def _mark_strings(body: Column) -> Column:
    """Prefix every JSON string with a marker so that ``"39"`` and ``39`` differ when parsed as strings."""
    return F.regexp_replace(
        body, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1'
    )


def _has_trailing_content(body: Column) -> Column:
    """Check for content after the line's first JSON value, which ``from_json`` ignores."""

    def get_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(suffix)))

    is_single_value = get_array_length("]").eqNullSafe(1) & get_array_length(
        ",0]"
    ).eqNullSafe(2)
    # Fast path: nearly every line ends at its first closing brace and needs no further parsing.
    n_trailing_bytes = (
        F.octet_length(body) - F.octet_length(F.substring_index(body, "}", 1)) - 1
    )
    return F.when(
        n_trailing_bytes > body.endswith("\r").cast("int"), ~is_single_value
    ).otherwise(False)


def _infer_json_type(token: Column) -> Column:
    """Infer a value's JSON type from its first character, after :func:`_mark_strings` has been applied."""
    json_type = F.when(token.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(token.startswith(prefix), type_name)
    return json_type.otherwise("number")


def _has_type_mismatch(field: StructField, record: Column, tokens: Column) -> Column:
    """Check whether the value of ``field`` has the wrong type, using the last value for duplicate keys."""
    token = tokens[_STRING_MARKER + field.name]
    if isinstance(field.dataType, IntegralType):
        return token.isNotNull() & token.try_cast(field.dataType).isNull()
    parse_failed = token.isNotNull() & record[field.name].isNull()
    if isinstance(field.dataType, NumericType):
        return parse_failed | F.left(token, F.lit(1)).isin(*_JSON_TYPE_BY_PREFIX)
    return parse_failed
