"""Checks that work on any table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from playmart.functions.text import has_markup
from playmart.functions.values import any_null, column, or_zero, sum_where
from playmart.operators.keys import Key, key_columns
from playmart.operators.rows import require_columns


def audit_key(rows: DataFrame, key: Key) -> DataFrame:
    """One row that says whether ``key`` is filled and unique, and by how much it is not."""
    key = key_columns(key)
    require_columns(rows, key)
    per_key = rows.groupBy(*map(column, key)).agg(F.count("*").alias("_n"))
    is_null = any_null(key)
    return per_key.agg(
        F.lit(",".join(key)).alias("key_columns"),
        or_zero(F.sum("_n")).alias("n_rows"),
        sum_where(is_null, "_n").alias("n_null_key"),
        F.count_if(~is_null).alias("n_keys"),
        F.count_if(~is_null & (F.col("_n") > 1)).alias("n_repeated_keys"),
    ).withColumn("is_valid", F.col("n_keys") == F.col("n_rows"))


def audit_foreign_key(rows: DataFrame, target: DataFrame, name: str) -> DataFrame:
    """One row on how well column ``name`` of ``rows`` leads to the key of that name in ``target``.

    Rows are counted per value before the join, so popular values and nulls join as one row each.
    """
    used = rows.groupBy(column(name).alias("value")).agg(F.count("*").alias("n"))
    known = target.select(column(name).alias("value"), F.lit(True).alias("is_known"))
    is_orphan = F.col("value").isNotNull() & F.col("is_known").isNull()
    return used.join(known, "value", "full").agg(
        or_zero(F.sum("n")).alias("n_rows"),
        sum_where(F.col("value").isNull(), "n").alias("n_null"),
        sum_where(is_orphan, "n").alias("n_orphan_rows"),
        F.count_if(is_orphan).alias("n_orphan_values"),
        F.count_if(F.col("n").isNull()).alias("n_unused"),
    )


def differences(stored: DataFrame, expected: DataFrame, key: Key) -> DataFrame:
    """The cells in which two versions of a table disagree, for the keys that both have once.

    Returns the key, ``column_name``, and ``stored_value`` and ``expected_value`` as text, over the
    columns of ``expected``. A null differs from any value.
    """
    key = key_columns(key)
    names = [name for name in expected.columns if name not in key]

    def as_texts(rows: DataFrame, side: str) -> DataFrame:
        texts = F.array(*[_as_text(rows.schema[name]) for name in names])
        return rows.select(*map(column, key), texts.alias(side))

    return (
        as_texts(stored, "stored_value")
        .join(as_texts(expected, "expected_value"), key)
        .filter("stored_value != expected_value")
        .withColumn("column_name", F.lit(names))
        .select(
            *map(column, key),
            F.inline(F.arrays_zip("column_name", "stored_value", "expected_value")),
        )
        .filter("stored_value IS DISTINCT FROM expected_value")
    )


def count_rows_and_nulls(rows: DataFrame, key: Key) -> DataFrame:
    """``n_rows``, ``n_keys`` and ``n_null_cells``: enough to tell two loads of a table apart."""
    n_null = sum(column(name).isNull().cast("int") for name in rows.columns)
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*map(column, key_columns(key))).alias("n_keys"),
        or_zero(F.sum(n_null)).alias("n_null_cells"),
    )


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows as ``(row_no, n_rows, row_json)``; ``n_rows`` is the size of the table."""
    as_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    shown = rows.limit(n).agg(F.collect_list(as_json).alias("rows"))
    return shown.select(F.posexplode("rows").alias("index", "row_json")).select(
        (F.col("index") + 1).alias("row_no"),
        rows.agg(F.count("*")).scalar().alias("n_rows"),
        "row_json",
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """One row per column: nulls and exact distinct values, and for text blanks, markup and length.

    All columns share one scan: cells are counted per column and value, and the rest is worked out
    once per distinct value.
    """
    fields = rows.schema.fields
    cells = rows.select(
        F.posexplode(F.array(*map(_as_text, fields))).alias("index", "value")
    )
    value = F.col("value")
    figures = (
        cells.groupBy("index", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("index")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(value.isNull(), "n").alias("n_null"),
            F.count("value").alias("n_distinct"),
            sum_where(value == "", "n").alias("n_empty"),
            sum_where(has_markup(value), "n").alias("n_markup"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    names = F.posexplode(F.lit(rows.columns)).alias("index", "column_name")
    columns = rows.sparkSession.range(1, numPartitions=1).select(names)
    is_text = F.col("column_name").isin(
        [f.name for f in fields if f.dataType == StringType()]
    )
    return columns.join(figures, "index", "left").select(
        "column_name",
        *[or_zero(name).alias(name) for name in ("n_rows", "n_null", "n_distinct")],
        *[
            F.when(is_text, or_zero(name)).alias(name)
            for name in ("n_empty", "n_markup")
        ],
        F.when(is_text, F.col("max_length")).alias("max_length"),
    )


def _as_text(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value = value + 0.0  # Turns -0.0 into 0.0.
    return value.cast("string")
