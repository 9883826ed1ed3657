import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions import draws
from holdfast.functions.risk import rule_risk_score
from holdfast.plans.ingestion.jobs import generate_customer_file, generate_customers
from holdfast.sources.csv_files import read_csv
from holdfast.sources.schemas import CUSTOMER_COLUMNS
from holdfast.sources.synthetic import (
    CATEGORIES,
    PAYMENT_METHODS,
    generate_synthetic_customers,
)
from tests.support import assert_same_rows, read_table, collect_dicts

N = 200_000
EXPECTED_RANGES = {
    "age": (18, 74),
    "quantity": (1, 9),
    "review_length": (10, 499),
    "days_since_last_purchase": (0, 364),
    "total_past_purchases": (0, 99),
    "returns": (0, 9),
}
EXPECTED_PROPORTIONS = {
    "gender": {"M": 0.5, "F": 0.5},
    "category": dict.fromkeys(CATEGORIES, 0.1),
    "payment_method": dict.fromkeys(PAYMENT_METHODS, 0.25),
    "rating": {1: 0.05, 2: 0.10, 3: 0.20, 4: 0.35, 5: 0.30},
    "device": {"Mobile": 0.5, "Desktop": 0.35, "Tablet": 0.15},
    "discount_used": {0: 0.6, 1: 0.4},
    "is_member": {0: 0.4, 1: 0.6},
    **{
        name: dict.fromkeys(range(low, high + 1), 1 / (high - low + 1))
        for name, (low, high) in EXPECTED_RANGES.items()
    },
}


@pytest.fixture(scope="module")
def customers(spark):
    return (
        generate_synthetic_customers(spark, N)
        .withColumn("risk", rule_risk_score())
        .toArrow()
        .to_pandas()
    )


def is_within_five_standard_errors(observed: float, expected: float, n: int) -> bool:
    return abs(observed - expected) <= 5 * math.sqrt(expected * (1 - expected) / n)


@pytest.mark.parametrize("column", EXPECTED_PROPORTIONS)
def test_value_frequencies_match_expected_proportions(customers, column):
    observed = customers[column].value_counts(normalize=True, dropna=False).to_dict()
    assert set(observed) == set(EXPECTED_PROPORTIONS[column])
    assert all(
        is_within_five_standard_errors(observed[value], expected, N)
        for value, expected in EXPECTED_PROPORTIONS[column].items()
    )


def test_amounts_follow_shifted_exponential_rounded_to_cents(customers):
    amounts = customers.purchase_amount
    assert amounts.min() >= 5 and (amounts == amounts.round(2)).all()
    assert amounts.mean() == pytest.approx(55, abs=5 * 50 / math.sqrt(N))
    assert is_within_five_standard_errors((amounts > 105).mean(), math.exp(-2), N)


def test_purchase_dates_span_full_range(customers):
    assert (customers.purchase_date.min(), customers.purchase_date.max()) == (
        dt.date(2020, 1, 1),
        dt.date(2024, 12, 30),
    )


def test_churn_rate_matches_risk_score(customers):
    assert is_within_five_standard_errors(customers.churned.mean(), 0.3602, N)
    for risk, group in customers.groupby("risk"):
        assert is_within_five_standard_errors(group.churned.mean(), risk, len(group))


def test_numeric_columns_have_no_pairwise_or_serial_correlation(customers):
    features = (
        customers.select_dtypes("number").drop(columns=["churned", "risk"]).to_numpy()
    )
    corr_matrix = np.corrcoef(np.hstack([features[1:], features[:-1]]).T)
    assert np.abs(corr_matrix - np.eye(len(corr_matrix))).max() < 5 / math.sqrt(N)


def test_rows_depend_on_seed_but_not_on_partitions_or_size(spark):
    baseline_df = generate_synthetic_customers(spark, 500, partitions=1)
    assert baseline_df.dtypes == list(CUSTOMER_COLUMNS.items())
    assert_same_rows(
        baseline_df,
        generate_synthetic_customers(spark, 900, partitions=7).where(
            "customer_id <= 'CUST_0000500'"
        ),
    )
    assert collect_dicts(baseline_df) != collect_dicts(
        generate_synthetic_customers(spark, 500, seed=1, partitions=1)
    )


def test_ids_are_padded_but_not_truncated(spark):
    ids_df = spark.range(1).select(
        *(
            draws.format_padded_id(F.lit(number), "CUST_", 7)
            for number in (1, 123_456_789)
        )
    )
    assert tuple(ids_df.first()) == ("CUST_0000001", "CUST_123456789")


def test_generate_customers_overwrites_existing_files(spark, tmp_path):
    generate_customers(spark, 700, str(tmp_path), seed=1)
    (summary,) = collect_dicts(generate_customers(spark, 300, str(tmp_path)))
    customers_df = read_csv(spark, [summary["csv_folder"]])
    assert_same_rows(customers_df, generate_synthetic_customers(spark, 300))
    assert (
        summary["total"] == 300
        and summary["churn_rate"] == customers_df.where("churned = 1").count() / 300
    )
    assert {
        file.read_text().partition("\n")[0] for file in tmp_path.rglob("*.csv")
    } == {",".join(CUSTOMER_COLUMNS)}


def test_generated_customer_file_matches_source_row_count(
    spark, small_data, empty_data
):
    assert (
        generate_customer_file(spark, small_data).count()
        == read_table(small_data, "customer_records").num_rows
    )
    assert generate_customer_file(spark, empty_data).count() == 0
