"""Column helpers for identifiers, numeric values and predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, treating dots and asterisks literally."""
    return F.col(quote_name(name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_null(column_names: Iterable[str]) -> Column:
    return any_of(column(name).isNull() for name in column_names)


def parse_user_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint (``'007'`` becomes 7); return null for any other text."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def zero_if_null(count: Column | str) -> Column:
    """Coalesce a null count, such as one from an outer join or an empty sum, to 0."""
    return F.coalesce(count, F.lit(0))


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum ``column_name`` over the rows matching ``condition``; return 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(column_name))))
