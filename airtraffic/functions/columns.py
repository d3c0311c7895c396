"""Small general-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def descending_sort_key(int_col: ColumnOrName) -> Column:
    """Return a key that reverses the sort order of `int_col`. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(int_col)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
