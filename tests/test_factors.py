"""Test the rule tree, odds ratios and segmentation against single-machine reference implementations."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import associations, splits
from holdfast.plans.reporting.jobs import (
    churn_odds_ratios,
    churn_rule_tree,
    segment_customers,
)
from holdfast.sources.schemas import NUMERIC_ATTRIBUTES
from holdfast.sources.synthetic import generate_synthetic_customers
from tests.support import (
    index_by_key,
    customer,
    make_df,
    read_table,
    collect_dicts,
    run_statement,
)


def build_brute_force_tree(rows: list[dict]) -> list[tuple]:
    rows = [
        row
        for row in rows
        if row["churned"] in (0, 1)
        and all(row[name] is not None for name in NUMERIC_ATTRIBUTES)
    ]

    def weighted_gini(node_rows: list[dict]) -> Fraction:
        n_churned = sum(row["churned"] for row in node_rows)
        return Fraction(2 * n_churned * (len(node_rows) - n_churned), len(node_rows))

    def build_subtree(node_id: int, node_rows: list[dict]) -> list[tuple]:
        best_split = None
        min_impurity = weighted_gini(node_rows)
        for name in NUMERIC_ATTRIBUTES if node_id < 8 else ():
            for threshold in sorted({row[name] for row in node_rows}):
                children = [row for row in node_rows if row[name] <= threshold], [
                    row for row in node_rows if row[name] > threshold
                ]
                if (
                    min(map(len, children)) * 100 >= len(rows)
                    and sum(map(weighted_gini, children)) < min_impurity
                ):
                    best_split = (name, threshold, children)
                    min_impurity = sum(map(weighted_gini, children))
        node = (node_id, len(node_rows), sum(row["churned"] for row in node_rows))
        if best_split is None:
            return [(*node, None, None)]
        return [
            (*node, *best_split[:2]),
            *build_subtree(2 * node_id, best_split[2][0]),
            *build_subtree(2 * node_id + 1, best_split[2][1]),
        ]

    return sorted(build_subtree(1, rows))


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_rule_tree_matches_exhaustive_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = build_brute_force_tree(
        read_table(data_dir, "customer_records").to_pylist()
    )
    assert sorted(map(tuple, churn_rule_tree(spark, data_dir).collect())) == expected


def test_split_ties_prefer_first_column_and_lowest_threshold(spark):
    rows = [
        customer(str(n), age=n, returns=n, churned=int(n in (0, 5))) for n in range(6)
    ]
    customers_df = make_df(spark, "customer_records", rows)
    assert sorted(
        map(tuple, splits.fit_rule_tree(customers_df).collect())
    ) == build_brute_force_tree(rows)
    best_splits = index_by_key(splits.find_best_splits(customers_df), "column_name")
    assert (best_splits["age"]["threshold"], best_splits["rating"]["threshold"]) == (
        0,
        None,
    )


def test_rule_tree_skips_zero_gain_splits(spark):
    rows = [
        customer(f"{age}{n}", age=age, churned=int(n == 0))
        for age in (20, 30, 40)
        for n in range(3)
    ]
    assert list(
        map(
            tuple,
            splits.fit_rule_tree(make_df(spark, "customer_records", rows)).collect(),
        )
    ) == [(1, 9, 3, None, None)]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_odds_ratios_converge_to_maximum_likelihood_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = index_by_key(churn_odds_ratios(spark, data_dir), "term")
    usable_ids = run_statement(data_dir, "usable_customers")["customer_id"].to_pylist()
    features_pdf = (
        run_statement(data_dir, "engineer_features")
        .to_pandas()
        .set_index("customer_id")
        .loc[usable_ids]
        .assign(intercept=1)
    )
    x = features_pdf[list(estimates)].to_numpy(float)
    y = features_pdf.churned.to_numpy(float)
    coefficients, std_errors = (
        np.array([row[name] for row in estimates.values()])
        for name in ("coefficient", "std_error")
    )

    p = (1 + np.tanh(x @ coefficients / 2)) / 2
    covariance = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    assert len(estimates) == 16 and {row["n_rows"] for row in estimates.values()} == {
        len(features_pdf)
    }
    assert (np.abs(covariance @ x.T @ (y - p)) < 1e-5 * std_errors).all()
    assert std_errors == pytest.approx(np.sqrt(np.diag(covariance)), rel=1e-6)
    assert [row["odds_ratio"] for row in estimates.values()] == pytest.approx(
        np.exp(coefficients)
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"extra": "7"},
        {"extra": "2 * age - rating"},
        {"extra": "churned + age / 1000"},
        {"extra": "CAST(churned = 1 AND age < 21 AS INT)"},
        {"extra": "returns", "churned": "0"},
    ],
    ids=["constant", "collinear", "separating", "partly separating", "one class"],
)
def test_estimates_are_null_without_unique_finite_optimum(spark, changes):
    customers_df = generate_synthetic_customers(spark, 500, partitions=2).withColumns(
        {name: F.expr(sql) for name, sql in changes.items()}
    )
    estimates = collect_dicts(
        associations.compute_odds_ratios(customers_df, ["age", "rating", "extra"])
    )
    assert [
        (row["coefficient"], row["odds_ratio"], row["std_error"]) for row in estimates
    ] == [(None, None, None)] * 4


@pytest.mark.parametrize("data", ["odd_data", "training_data"])
def test_segments_are_converged_ordered_and_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customers_pdf = (
        run_statement(data_dir, "usable_customers").to_pandas().set_index("customer_id")
    )
    segments_pdf = (
        segment_customers(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
        .loc[customers_pdf.index]
    )
    points = customers_pdf[
        ["days_since_last_purchase", "total_past_purchases", "rating", "returns"]
    ].assign(amount=np.log1p(customers_pdf.purchase_amount))
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.days_since_last_purchase.is_monotonic_increasing
    )
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(customers_pdf)), segments_pdf.segment - 1]
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment - 1).mean() >= 0.99
    assert (segments_pdf.distance**2).sum() <= 0.68 * (points.to_numpy() ** 2).sum()
    assert segments_pdf.segment_churn_rate.to_numpy() == pytest.approx(
        customers_pdf.churned.groupby(segments_pdf.segment).transform("mean")
    )
    rerun_pdf = (
        segment_customers(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
    )
    assert rerun_pdf.segment.loc[customers_pdf.index].equals(segments_pdf.segment)


def test_empty_tables(spark, empty_data):
    assert (
        churn_rule_tree(spark, empty_data).count()
        == segment_customers(spark, empty_data).count()
        == 0
    )
    assert [
        row.coefficient for row in churn_odds_ratios(spark, empty_data).collect()
    ] == [None] * 16
