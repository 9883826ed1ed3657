"""Rule-based churn risk scoring, used as the baseline that a trained model must match."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import flag, sum_columns


class RiskRule(NamedTuple):
    """A SQL predicate on a customer record and the weight added to the risk score when it matches."""

    condition: str
    weight: float


# The four churn indicators: inactivity, a low rating, many returns and a short purchase history.
CHURN_RULES = (
    RiskRule("days_since_last_purchase > 90", 0.3),
    RiskRule("rating <= 2", 0.3),
    RiskRule("returns > 5", 0.2),
    RiskRule("total_past_purchases < 5", 0.2),
)

# Sum weights as integer millionths so that floating-point error cannot make equal scores differ.
WEIGHT_SCALE = 1_000_000


def rule_risk_score(rules: Sequence[RiskRule] = CHURN_RULES) -> Column:
    """Sum the weights of the matching rules and clamp the result to [0, 1]. Never null."""
    scaled_score = sum_columns(
        flag(F.expr(rule.condition)) * round(rule.weight * WEIGHT_SCALE)
        for rule in rules
    )
    return (
        F.greatest(F.least(scaled_score, F.lit(WEIGHT_SCALE)), F.lit(0)) / WEIGHT_SCALE
    )


def count_matched_rules(rules: Sequence[RiskRule] = CHURN_RULES) -> Column:
    return sum_columns(flag(F.expr(rule.condition)) for rule in rules)
