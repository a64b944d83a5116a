"""Null-key filtering and deduplication by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.values import any_null, any_of, quote_name
from playmart.operators.rows import clean_values, require_columns, select_rename

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def drop_null_keys(df: DataFrame, key: Key) -> DataFrame:
    """Drop rows with a null or NaN in any ``key`` column."""
    key = key_columns(key)
    require_columns(df, key)
    nan_checks = [
        F.isnan(quote_name(name))
        for name, dtype in df.dtypes
        if name in key and dtype in ("float", "double")
    ]
    return df.filter(~any_of([any_null(key), *nan_checks]))


def keep_first(
    df: DataFrame, key: Key, order_by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order_by`` and dropping null keys.

    The remaining columns break ties, so the result is deterministic across task retries.
    ``aggregates`` are evaluated over all rows of a key and added as columns. Map-side partial
    aggregation means that even a heavily skewed key shuffles only one row per task.
    """
    key = key_columns(key)
    require_columns(df, order_by)
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key
    ]
    first_row = F.min(F.struct(*map(quote_name, value_cols))).alias("_first")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated = (
        drop_null_keys(df, key)
        .groupBy(*map(quote_name, key))
        .agg(first_row, *agg_exprs)
    )
    output_cols = [
        ("" if name in key else "_first.") + quote_name(name) for name in df.columns
    ]
    return deduplicated.select(*output_cols, *aggregates)


def flag_new_keys(
    df: DataFrame, existing: DataFrame, key: Key, flag_col: str = "is_new"
) -> DataFrame:
    """Flag rows whose key is not in ``existing``. The key must be unique in both DataFrames.

    The output is partitioned by the first key column, which should have high cardinality, so a
    downstream join on that column needs no additional shuffle.
    """
    key = key_columns(key)
    existing_keys = existing.select(
        *map(quote_name, key), F.lit(True).alias("_earlier")
    )
    combined = df.unionByName(existing_keys, allowMissingColumns=True).repartition(
        quote_name(key[0])
    )
    n_existing = F.count("_earlier").over(Window.partitionBy(*map(quote_name, key)))
    flagged = combined.withColumn(flag_col, (n_existing == 0) | any_null(key)).filter(
        F.isnull("_earlier")
    )
    return flagged.select(*map(quote_name, df.columns), flag_col)


def prepare_batch(
    df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    key: Key | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Prepare a batch for loading: map its columns, deduplicate by key and clean its values.

    ``key`` refers to the renamed columns and is compared before cleaning. Values in the ``order_by``
    columns pass through unchanged, whether or not those columns are mapped.
    """
    if mapping is not None:
        df = select_rename(df, {**{name: name for name in order_by}, **mapping})
        order_by = [mapping.get(name, name) for name in order_by]
    if key is not None:
        df = keep_first(df, key, order_by)
    return clean_values(df, skip=order_by)
