import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdfast.functions.features import Thresholds, feature_columns
from holdfast.functions.risk import RiskRule, rule_risk_score
from holdfast.operators.preparation import with_features
from holdfast.sources.schemas import ATTRIBUTES
from tests.support import customer, make_df, collect_dicts

INPUT_COLUMNS = (
    "purchase_amount",
    "quantity",
    "rating",
    "review_length",
    "days_since_last_purchase",
    "total_past_purchases",
    "returns",
    "purchase_date",
)
# Each case is (inputs, expected): the twelve features and the risk score, computed by hand.
CASES = {
    "every flag just off": (
        (100.00, 3, 3, 100, 90, 20, 5, dt.date(2020, 2, 29)),
        (33.33, 0.2381, 0, 0, 0, 0, 0, 8.15, 2020, 2, 7, 4.6151, 0.0),
    ),
    "every flag just on": (
        (100.01, 1, 2, 10, 91, 21, 6, dt.date(2023, 1, 1)),
        (100.01, 0.2727, 1, 1, 1, 1, 1, 6.74, 2023, 1, 1, 4.6152, 0.8),
    ),
    "every warning sign": (
        (5.00, 9, 1, 10, 364, 0, 9, dt.date(2024, 12, 30)),
        (0.56, 9.0, 0, 1, 1, 0, 1, -4.09, 2024, 12, 2, 1.7918, 1.0),
    ),
    "a rounding tie": (
        (38.91, 2, 5, 499, 0, 5, 0, dt.date(2020, 1, 1)),
        (19.46, 0.0, 0, 0, 0, 0, 0, 11.64, 2020, 1, 4, 3.6866, 0.0),
    ),
    "zero divisors and no logarithm": (
        (-1.0, 0, 5, 0, 365, -1, 0, dt.date(2020, 1, 1)),
        (None, None, 0, 1, 0, 0, 0, 1.2, 2020, 1, 4, None, 0.5),
    ),
    "nothing known": (
        (None,) * 8,
        (None, None, 0, 0, 0, 0, 0, None, None, None, None, None, 0.0),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_features_and_risk(spark, case):
    inputs, expected = CASES[case]
    customer_df = make_df(
        spark, "customer_records", [customer("a", **dict(zip(INPUT_COLUMNS, inputs)))]
    )
    assert (
        tuple(
            customer_df.select(*feature_columns().values(), rule_risk_score()).first()
        )
        == expected
    )


def test_features_are_appended_after_input_columns(spark):
    features_df = with_features(make_df(spark, "customer_records", [customer("a")]))
    assert features_df.columns == [
        "customer_id",
        *ATTRIBUTES,
        "churned",
        *feature_columns(),
    ]
    assert len(features_df.columns) == 29


def test_thresholds_are_configurable(spark):
    customer_df = make_df(
        spark, "customer_records", [customer("a", days_since_last_purchase=61)]
    )
    (features,) = collect_dicts(
        with_features(
            customer_df, Thresholds(high_spend=49, inactive_days=60, low_rating=4)
        )
    )
    assert (
        features["is_high_spender"],
        features["is_inactive"],
        features["is_low_rating"],
    ) == (1, 1, 1)


@pytest.mark.parametrize(
    ("weights", "risk"), [((0.1, 0.2), 0.3), ((0.7, 0.7), 1.0), ((0.2, -0.5), 0.0)]
)
def test_risk_is_exact_and_clipped(spark, weights, risk):
    rules = [RiskRule("id = 0", weight) for weight in weights]
    assert spark.range(1).select(rule_risk_score(rules), F.lit(risk)).first()[0] == risk
