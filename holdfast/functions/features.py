"""The twelve spending, risk, engagement and calendar features of a customer record.

A null operand, division by zero or the logarithm of a non-positive number yields null, except in
flags, which are 0 when their condition is false or null. Rounding is half away from zero.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import (
    ColumnOrName,
    as_column,
    as_double,
    flag,
    rounded,
    sum_columns,
)

# Weights for past purchases, rating, recency in days, review length and returns, in that order.
ENGAGEMENT_WEIGHTS = (0.3, 0.3, 0.01, 0.01, -0.5)
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the behaviour flags. Only ``low_rating`` is inclusive."""

    high_spend: float = 100
    inactive_days: int = 90
    low_rating: int = 2
    frequent_purchases: int = 20
    high_returns: int = 5


DEFAULT_THRESHOLDS = Thresholds()


def spend_per_item(
    amount: ColumnOrName = "purchase_amount", quantity: ColumnOrName = "quantity"
) -> Column:
    return rounded(F.try_divide(as_double(amount), as_double(quantity)), 2)


def return_rate(
    returns: ColumnOrName = "returns",
    past_purchases: ColumnOrName = "total_past_purchases",
) -> Column:
    """Compute returns per purchase, counting the current purchase. The rate can exceed 1."""
    return rounded(F.try_divide(as_double(returns), as_double(past_purchases) + 1), 4)


def is_high_spender(
    amount: ColumnOrName = "purchase_amount", above: float = Thresholds.high_spend
) -> Column:
    return flag(as_column(amount) > above)


def is_inactive(
    days: ColumnOrName = "days_since_last_purchase",
    above: int = Thresholds.inactive_days,
) -> Column:
    return flag(as_column(days) > above)


def is_low_rating(
    rating: ColumnOrName = "rating", at_most: int = Thresholds.low_rating
) -> Column:
    return flag(as_column(rating) <= at_most)


def is_frequent_buyer(
    past_purchases: ColumnOrName = "total_past_purchases",
    above: int = Thresholds.frequent_purchases,
) -> Column:
    return flag(as_column(past_purchases) > above)


def is_high_returner(
    returns: ColumnOrName = "returns", above: int = Thresholds.high_returns
) -> Column:
    return flag(as_column(returns) > above)


def engagement_score(
    past_purchases: ColumnOrName = "total_past_purchases",
    rating: ColumnOrName = "rating",
    days: ColumnOrName = "days_since_last_purchase",
    review_length: ColumnOrName = "review_length",
    returns: ColumnOrName = "returns",
) -> Column:
    """Compute a weighted sum of loyalty signals. Returns are penalized, so the score can be negative."""
    signals = (
        past_purchases,
        rating,
        DAYS_PER_YEAR - as_double(days),
        review_length,
        returns,
    )
    return rounded(
        sum_columns(
            weight * as_double(signal)
            for weight, signal in zip(ENGAGEMENT_WEIGHTS, signals)
        ),
        2,
    )


def purchase_year(date: ColumnOrName = "purchase_date") -> Column:
    return F.year(date)


def purchase_month(date: ColumnOrName = "purchase_date") -> Column:
    return F.month(date)


def purchase_day(date: ColumnOrName = "purchase_date") -> Column:
    """Return the day of the week, from Sunday (1) to Saturday (7)."""
    return F.dayofweek(date)


def log_purchase(amount: ColumnOrName = "purchase_amount") -> Column:
    """Compute ``ln(amount + 1)`` to reduce the skew of purchase amounts."""
    return rounded(F.ln(as_double(amount) + 1), 4)


def behaviour_flags(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    return {
        "is_high_spender": is_high_spender(above=thresholds.high_spend),
        "is_inactive": is_inactive(above=thresholds.inactive_days),
        "is_low_rating": is_low_rating(at_most=thresholds.low_rating),
        "is_frequent_buyer": is_frequent_buyer(above=thresholds.frequent_purchases),
        "is_high_returner": is_high_returner(above=thresholds.high_returns),
    }


def feature_columns(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return all twelve feature expressions by name, in the column order of the feature table."""
    return {
        "spend_per_item": spend_per_item(),
        "return_rate": return_rate(),
        **behaviour_flags(thresholds),
        "engagement_score": engagement_score(),
        "purchase_year": purchase_year(),
        "purchase_month": purchase_month(),
        "purchase_day": purchase_day(),
        "log_purchase": log_purchase(),
    }
