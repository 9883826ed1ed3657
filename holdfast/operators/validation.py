"""Data quality checks for customer records: missing values, valid ranges and eligibility for modelling."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import is_binary, all_not_null
from holdfast.sources.schemas import ATTRIBUTES, CUSTOMER_COLUMNS, KEY, LABEL

# Inclusive (min, max) bounds for each numeric and date column. None means unbounded.
VALID_RANGES = {
    "age": (18, 74),
    "purchase_amount": (5, None),
    "quantity": (1, 9),
    "rating": (1, 5),
    "review_length": (10, 499),
    "days_since_last_purchase": (0, 364),
    "total_past_purchases": (0, 99),
    "returns": (0, 9),
    "discount_used": (0, 1),
    "is_member": (0, 1),
    "purchase_date": (dt.date(2020, 1, 1), dt.date(2024, 12, 30)),
    LABEL: (0, 1),
}


def with_validation_problems(
    customers: DataFrame, ranges: Mapping[str, tuple] = VALID_RANGES
) -> DataFrame:
    """Add ``problems``, an array of (``column_name``, ``problem``) structs that is empty for a clean record."""
    problem_structs = [
        F.when(
            problem.isNotNull(),
            F.struct(F.lit(name).alias("column_name"), problem.alias("problem")),
        )
        for name, problem in _build_column_checks(ranges).items()
    ]
    return customers.withColumn("problems", F.array_compact(F.array(*problem_structs)))


def is_clean(ranges: Mapping[str, tuple] = VALID_RANGES) -> Column:
    """Return whether a record passes every check in ``with_validation_problems``, without building the array."""
    return F.coalesce(*_build_column_checks(ranges).values()).isNull()


def is_scorable() -> Column:
    """Return whether all model features can be derived from a record. Never null."""
    has_valid_amounts = (
        (F.col("quantity") > 0)
        & (F.col("purchase_amount") >= 0)
        & (F.col("total_past_purchases") >= 0)
    )
    return all_not_null(ATTRIBUTES) & has_valid_amounts


def is_usable() -> Column:
    """Return whether a record is usable for training: scorable, with a key and a binary label. Never null."""
    return is_scorable() & all_not_null([KEY, LABEL]) & is_binary(LABEL)


def filter_usable(customers: DataFrame) -> DataFrame:
    return customers.where(is_usable())


def _build_column_checks(ranges: Mapping[str, tuple]) -> dict[str, Column]:
    return {
        name: _check_column(name, data_type, ranges.get(name))
        for name, data_type in CUSTOMER_COLUMNS.items()
        if name != KEY
    }


def _check_column(name: str, data_type: str, bounds: tuple | None) -> Column:
    value = F.col(name)
    problem = F.when(value.isNull(), "missing")
    if data_type == "string":
        problem = problem.when(F.trim(value) == "", "missing")
    low, high = bounds or (None, None)
    if low is not None:
        problem = problem.when(value < low, "out_of_range")
    if high is not None:
        problem = problem.when(value > high, "out_of_range")
    return problem
