"""Relational-style constraint checks for data types, maximum lengths and primary keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from playmart.functions.values import any_of, column, quote_name
from playmart.operators.joins import lookup_join
from playmart.operators.keys import keep_first
from playmart.operators.rows import with_columns_evaluated_once, require_columns
from playmart.warehouse.specs import TableSpec

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class ConstraintError(ValueError):
    """Raised when a batch is rejected. ``violations`` lists every constraint violation."""

    def __init__(self, table: str, count: int, violations: DataFrame):
        super().__init__(f"The batch breaks the rules of table {table} {count} times.")
        self.violations = violations


class _Rule(NamedTuple):
    column_name: str
    name: str
    broken: Column


def is_too_long(spec: TableSpec) -> Column:
    """Return a non-null boolean column that is true if any value exceeds its maximum length."""
    return F.coalesce(any_of(rule.broken for rule in _length_rules(spec)), F.lit(False))


def enforce_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns by name, cast them to its schema and validate rows inline.

    The first null key, length violation or type mismatch fails the job, and a failed job commits
    nothing. This needs no extra pass over the data; :func:`violations` needs one, but reports
    every violation.
    """
    require_columns(df, spec.names)
    error_messages = [
        F.when(rule.broken, f"Refused: {rule.name} in {spec.name}.{rule.column_name}")
        for rule in _row_rules(df, spec)
    ]
    if error_messages:
        first_error = F.coalesce(*error_messages)
        first_col = spec.names[0]
        validated_col = F.when(first_error.isNull(), column(first_col)).otherwise(
            F.raise_error(first_error)
        )
        df = df.withColumn(first_col, validated_col)
    return df.selectExpr(
        *[
            f"CAST({quote_name(n)} AS {data_type}) AS {quote_name(n)}"
            for n, data_type in spec.columns.items()
        ]
    )


def enforce_unique_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a check that fails the job on duplicate keys. A join on the key reuses this shuffle."""
    if not spec.key:
        return df
    # Prevent pushdown of the null-key filter, which would run validation on rows that a join removes.
    df = with_columns_evaluated_once(
        df, {name: column(name) for name in spec.key}
    ).select(*map(column, df.columns))
    counted_df = keep_first(df, spec.key, _copies=F.count("*"))
    check = F.assert_true(
        F.col("_copies") == 1, f"Refused: repeated_key in {spec.name}"
    )
    return counted_df.filter(check.isNull()).drop("_copies")


def enforce_new_keys(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> DataFrame:
    """Add a check that fails the job if a key is already present in ``existing_df``."""
    existing_keys_df = existing_df.select(
        *map(quote_name, spec.key), F.lit(True).alias("_stored")
    )
    check = F.assert_true(
        F.col("_stored").isNull(), f"Refused: stored_key in {spec.name}"
    )
    return (
        df.join(existing_keys_df, list(spec.key), "left")
        .filter(check.isNull())
        .drop("_stored")
    )


def cast_key_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the key columns early, so that ``'07'`` and ``'7'`` compare as the same key."""
    require_columns(df, spec.key)
    for rule in _type_rules(df, spec.restricted_to(())):
        name = rule.column_name
        error_expr = F.raise_error(f"Refused: {rule.name} in {spec.name}.{name}")
        cast_value = column(name).try_cast(spec.columns[name])
        df = df.withColumn(name, F.when(rule.broken, error_expr).otherwise(cast_value))
    return df


def violations(
    df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return every violation that blocks inserting ``df`` into a table containing ``existing_df``.

    The ``order`` columns identify a row and determine which of two equal keys is the duplicate.
    The result has one row per violation, with those columns plus ``column_name``, ``rule`` and
    ``value_length``. ``rule`` is ``null_key``, ``stored_key``, ``repeated_key``, ``too_long`` or
    ``wrong_type``. Keys only count as duplicates among rows with equal ``within`` columns.
    """
    require_columns(df, [*spec.names, *order])
    rules = _row_rules(df, spec)
    if spec.key:
        df = _with_key_conflict_info(df, spec, existing_df, order, within)
        for name in spec.key:
            rules.append(_Rule(name, "stored_key", F.col("_stored")))
            rules.append(
                _Rule(name, "repeated_key", F.struct(*order) > F.col("_first"))
            )
    violation_structs = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column_name).alias("column_name"),
                F.lit(rule.name).alias("rule"),
                F.length(column(rule.column_name).cast("string")).alias("value_length"),
            ),
        )
        for rule in rules or [_Rule(spec.names[0], "none", F.lit(False))]
    ]
    exploded_df = df.select(*order, F.inline(F.array(*violation_structs)))
    return exploded_df.filter(F.col("rule").isNotNull())


def _with_key_conflict_info(
    df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame,
    order: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add each key's first position in the batch (``_first``) and whether it already exists (``_stored``)."""
    cast_keys = {
        f"_key{i}": column(n).try_cast(spec.columns[n]) for i, n in enumerate(spec.key)
    }
    key_cols = list(cast_keys)
    df = df.withColumns(cast_keys)
    existing_keys_df = existing_df.withColumns(cast_keys).select(
        *key_cols, F.lit(True).alias("_stored")
    )
    first_seen_df = df.groupBy(*key_cols, *within).agg(
        F.min(F.struct(*order)).alias("_first")
    )
    return lookup_join(
        df, first_seen_df.join(existing_keys_df, key_cols, "left"), [*key_cols, *within]
    )


def _row_rules(df: DataFrame, spec: TableSpec) -> list[_Rule]:
    null_key_rules = [
        _Rule(name, "null_key", column(name).isNull()) for name in spec.key
    ]
    return null_key_rules + _type_rules(df, spec) + _length_rules(spec)


def _length_rules(spec: TableSpec) -> list[_Rule]:
    return [
        _Rule(name, "too_long", F.length(quote_name(name)) > limit)
        for name, limit in spec.max_lengths.items()
    ]


def _type_rules(df: DataFrame, spec: TableSpec) -> list[_Rule]:
    rules = []
    for name, target_type in spec.columns.items():
        source_type = df.schema[name].dataType
        if source_type.simpleString() == target_type:
            continue
        value = column(name)
        cast_value = value.try_cast(target_type)
        is_invalid = value.isNotNull() & cast_value.isNull()
        if isinstance(source_type, FractionalType) and target_type in INTEGER_TYPES:
            is_invalid = is_invalid | (cast_value != value)
        rules.append(_Rule(name, "wrong_type", is_invalid))
    return rules
