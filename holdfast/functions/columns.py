"""Column helpers shared by the other expression modules."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def as_double(column: ColumnOrName) -> Column:
    """Cast the column to double to avoid integer overflow in arithmetic on extreme values."""
    return as_column(column).cast("double")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_binary(column: ColumnOrName) -> Column:
    return as_column(column).isin(0, 1)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in column_names)


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(add, terms)


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division of non-negative integers."""
    return F.call_function("div", dividend, divisor)


def decile(rank: Column, row_count: Column) -> Column:
    """Return the decile (1 to 10) of a 1-based ``rank`` among ``row_count`` ordered rows."""
    return (floor_div((rank - 1) * 10, row_count) + 1).cast("int")


def rounded(value: Column, decimals: int) -> Column:
    """Round a double exactly like ``F.round``, using its slow decimal path only for huge values and near ties."""
    scale = float(10**decimals)
    scaled = value * scale
    nearest = F.rint(scaled)
    # The multiplication introduces a relative error below 1e-15.
    is_unambiguous = F.abs(scaled - nearest) + F.abs(scaled) * 1e-12 < 0.4999
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(is_unambiguous, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )
