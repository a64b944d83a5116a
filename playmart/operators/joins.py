"""Dimension lookups that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import any_null, column, quote_name
from playmart.operators.keys import Key, key_columns


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: Key, how: str = "left"
) -> DataFrame:
    """Join like ``df.join(dimension, on, how)``, handling skew from hot or null keys in ``df``.

    No broadcast hint is used: Spark broadcasts the dimension automatically if it is small enough.
    Otherwise both sides are shuffled with a salt as an extra join key, which has two effects:

    * Rows with a null key, which never match, are distributed across all partitions.
    * Each side gets its own shuffle directly below the join. Adaptive query execution splits a
      skewed partition only with that plan shape; it does not if the dimension was just aggregated
      on the join key, or if the next operator could reuse the join's partitioning.
    """
    join_keys = key_columns(on)
    null_key_salt = F.when(any_null(join_keys), F.hash(*map(quote_name, df.columns)))
    salt = null_key_salt.otherwise(F.hash(*map(quote_name, join_keys)))
    # Cast to the left side's key types, since equal numbers of different types hash differently.
    dimension_salt = F.hash(
        *[column(name).try_cast(df.schema[name].dataType) for name in join_keys]
    )
    salted = df.withColumn("_salt", salt)
    return salted.join(
        dimension.withColumn("_salt", dimension_salt), ["_salt", *join_keys], how
    ).drop("_salt")
