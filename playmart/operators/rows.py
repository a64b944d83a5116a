"""Generic projections and filters. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import empty_to_null, sanitize
from playmart.functions.values import all_of, column, nan_to_null, quote_name

# Sanitizing more columns in one step generates a method that is too long for the JVM to compile,
# and runs three times slower.
_COLUMNS_PER_STEP = 3


class MissingColumnError(ValueError):
    """Raised when a required column is missing from a DataFrame."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnError(
            f"Missing columns {missing}; there are only {available}."
        )


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in mapping order."""
    require_columns(df, mapping)
    return df.select(
        [column(source).alias(target) for source, target in mapping.items()]
    )


def filter_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Return rows where every column in ``conditions`` equals its given value. Nulls never match.

    Names and values are never interpolated into SQL, so both may come from untrusted input.
    """
    require_columns(df, conditions)
    return df.filter(
        all_of(column(name) == F.lit(value) for name, value in conditions.items())
    )


def union_batches(
    batches: Iterable[DataFrame], fill_missing: bool = False
) -> DataFrame:
    """Union batches by column name, keeping duplicates; ``fill_missing`` allows missing columns."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), batches)


def union_labelled(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union batches, prepending a ``label_col`` column that holds each batch's name."""
    return union_batches(
        df.select(F.lit(name).alias(label_col), "*") for name, df in batches.items()
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``df.withColumns(columns)``, but evaluate each once and place them last.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it, repeating expensive work. Wrapping the expressions in a single-row generator prevents that,
    while filters on the other columns are still pushed down to the scan.
    """
    passthrough_cols = [quote_name(name) for name in df.columns if name not in columns]
    values = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def sanitize_table(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Sanitize HTML in every string column except those in ``skip``."""
    original_cols = df.columns
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in skip
    ]
    for batch in batched(string_cols, _COLUMNS_PER_STEP):
        df = with_columns_evaluated_once(
            df, {name: sanitize(column(name)) for name in batch}
        )
    return df.select(*map(quote_name, original_cols))


def blanks_to_null(
    df: DataFrame, skip: Sequence[str] = (), keep_empty_text: bool = False
) -> DataFrame:
    """Replace NaN and, unless ``keep_empty_text`` is set, empty strings with null."""
    converters = {"double": nan_to_null, "float": nan_to_null}
    if not keep_empty_text:
        converters["string"] = empty_to_null
    target_cols = [
        (name, dtype)
        for name, dtype in df.dtypes
        if dtype in converters and name not in skip
    ]
    return df.withColumns(
        {name: converters[dtype](column(name)) for name, dtype in target_cols}
    )


def clean_values(
    df: DataFrame, skip: Sequence[str] = (), keep_empty_text: bool = False
) -> DataFrame:
    """Apply the standard cleaning before a write: sanitize strings, then replace blanks with null."""
    return blanks_to_null(sanitize_table(df, skip), skip, keep_empty_text)
