import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from holdfast.operators import evaluation
from holdfast.plans.lifecycle.jobs import approx_active_customers
from holdfast.plans.monitoring import jobs
from holdfast.plans.reporting.jobs import approx_measure_quantiles
from holdfast.sources.inputs import read_input
from tests.support import (
    index_by_key,
    get_data_dir,
    append_input_file,
    make_df,
    parse_utc,
    pairwise_auc,
    read_table,
    collect_dicts,
    run_statement,
)

# (label, score, prediction), with one score tied across the classes.
SAMPLE_PREDICTIONS = [
    (1, 0.9, 1),
    (1, 0.8, 1),
    (0, 0.8, 1),
    (0, 0.6, 1),
    (1, 0.4, 0),
    (0, 0.3, 0),
    (0, 0.2, 0),
    (0, 0.1, 0),
]


def make_score_log_rows(
    predictions_by_model: dict, scored_at_by_model: dict | None = None
) -> list[dict]:
    rows = [
        (name, *row)
        for name, model_rows in predictions_by_model.items()
        for row in model_rows
    ]
    return [
        {
            "score_id": n,
            "model_name": name,
            "scored_at": parse_utc((scored_at_by_model or {}).get(name, "2024-03-04")),
            "churned": int(churned),
            "score": float(score),
            "prediction": int(prediction),
        }
        for n, (name, churned, score, prediction) in enumerate(rows)
    ]


def test_metrics_match_hand_computed_values(spark):
    (metrics,) = collect_dicts(
        evaluation.compute_model_metrics(
            make_df(spark, "score_log", make_score_log_rows({"m": SAMPLE_PREDICTIONS})),
            ["model_name"],
        )
    )
    assert (metrics["auc"], metrics["accuracy"], metrics["f1"]) == pytest.approx(
        (0.833333, 0.625, 0.630952), abs=1e-6
    )


def test_metrics_match_mllib_evaluators(spark, small_data):
    score_log_df = (
        read_input(spark, small_data, "score_log")
        .where("model_name = 'forest_v2'")
        .dropna()
    )
    (metrics,) = collect_dicts(
        evaluation.compute_model_metrics(score_log_df, ["model_name"])
    )
    predictions_df = score_log_df.select(
        "score",
        F.col("prediction").cast("double"),
        F.col("churned").cast("double").alias("label"),
    )
    assert metrics["auc"] == pytest.approx(
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            predictions_df
        )
    )
    for metric in ("accuracy", "f1"):
        assert metrics[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric).evaluate(
                predictions_df
            )
        )


def test_auc_matches_pairwise_definition_on_edge_cases(spark, odd_data):
    labelled_scores = run_statement(odd_data, "judged_scores").to_pylist()
    for model, row in index_by_key(
        jobs.roc_auc_by_model(spark, odd_data), "model_name"
    ).items():
        assert row["auc"] == pairwise_auc(
            (r["score"], r["churned"])
            for r in labelled_scores
            if r["model_name"] == model
        )


def test_best_model_prefers_oldest_on_tie_and_requires_positive_metric(spark, tmp_path):
    tied_rows = make_score_log_rows(
        {"a": SAMPLE_PREDICTIONS, "b": SAMPLE_PREDICTIONS * 3, "c": SAMPLE_PREDICTIONS},
        {"b": "2024-01-01", "c": "2024-01-01"},
    )
    assert (
        jobs.best_model(
            spark, append_input_file(tmp_path / "tied", "score_log", tied_rows)
        )
        .first()
        .model_name
        == "b"
    )
    ineligible_rows = make_score_log_rows(
        {"a": [(1, 0.1, 0), (0, 0.9, 1)], "b": [(1, 0.5, 1)]}
    )
    assert (
        jobs.best_model(
            spark, append_input_file(tmp_path / "wrong", "score_log", ineligible_rows)
        ).count()
        == 0
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_isotonic_calibration_matches_max_min_formula(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = index_by_key(jobs.calibrate_scores(spark, data_dir), "model_name", "score")
    score_counts = (
        run_statement(data_dir, "judged_scores")
        .to_pandas()
        .groupby(["model_name", "score"])
        .churned.agg(["size", "sum"])
    )
    assert set(actual) == set(score_counts.index)
    for model, model_counts in score_counts.groupby("model_name"):
        cum_rows, cum_churned = (
            np.concatenate(([0], model_counts[name].cumsum()))
            for name in ("size", "sum")
        )
        for i, (key, counts) in enumerate(model_counts.iterrows()):
            rates = (cum_churned[None, i + 1 :] - cum_churned[: i + 1, None]) / (
                cum_rows[None, i + 1 :] - cum_rows[: i + 1, None]
            )
            assert actual[key]["calibrated"] == pytest.approx(
                rates.min(axis=1).max(), abs=1e-12
            ), model
            assert (actual[key]["n_rows"], actual[key]["n_churned"]) == (
                counts["size"],
                counts["sum"],
            )


def test_confidence_intervals_match_row_level_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(3)

    def simulate_predictions(
        n_rows: int, signal: float, decimals: int, churn_rate: float = 0.35
    ) -> np.ndarray:
        churned = rng.random(n_rows) < churn_rate
        score = np.round(rng.normal(size=n_rows) + signal * churned, decimals)
        return np.column_stack([churned, score, score > signal / 2])

    predictions_by_model = {
        "fine": simulate_predictions(600, 1, 9),
        "tied": simulate_predictions(400, 1, 0),
        "nearly perfect": simulate_predictions(1_500, 4.5, 9),
        "perfect": simulate_predictions(200, 50, 9),
        "constant": simulate_predictions(300, 0, -3),
        "rare churn": simulate_predictions(2_000, 1, 9, churn_rate=0.04),
        "too small": simulate_predictions(90, 1, 9),
    }
    rows = make_score_log_rows(predictions_by_model)
    data_dir = append_input_file(
        tmp_path,
        "score_log",
        [*rows, *rows[:50], {**rows[0], "score_id": -1, "prediction": None}],
    )
    actual = index_by_key(
        jobs.bootstrap_metric_intervals(spark, data_dir), "model_name", "metric"
    )
    assert actual == index_by_key(
        jobs.bootstrap_metric_intervals(spark, data_dir), "model_name", "metric"
    )
    assert {name for name, _ in actual} == set(predictions_by_model) - {"too small"}

    def compute_metrics(sample: np.ndarray) -> list[float]:
        churned, score, prediction = sample.T
        n_positive = churned.sum()
        auc = (
            pd.Series(score).rank().to_numpy()[churned == 1].mean()
            - (n_positive + 1) / 2
        ) / (len(sample) - n_positive)
        class_masks = [(churned == label, prediction == label) for label in (0, 1)]
        weighted_f1 = [
            y_true.mean() * 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
            for y_true, y_pred in class_masks
        ]
        return [auc, (churned == prediction).mean(), sum(weighted_f1)]

    for name in set(predictions_by_model) - {"too small"}:
        sample = predictions_by_model[name]
        bootstrap_metrics = [
            compute_metrics(sample[rng.integers(len(sample), size=len(sample))])
            for _ in range(3_000)
        ]
        for metric, value, low, high in zip(
            ("AUC", "Accuracy", "F1"),
            compute_metrics(sample),
            *np.percentile(bootstrap_metrics, [2.5, 97.5], axis=0),
        ):
            row = actual[name, metric]
            tolerance = (high - low) / 4 + 1e-9
            assert (row["n_rows"], row["metric_value"]) == (
                len(sample),
                pytest.approx(value, abs=1e-12),
            )
            assert (row["lower_bound"], row["upper_bound"]) == pytest.approx(
                (low, high), abs=tolerance
            ), (name, metric)


@pytest.fixture(scope="module")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write a score log whose scores differ on the order of 1e-9, with about a third exactly tied."""
    rng = np.random.default_rng(5)
    churned = rng.random(60_000) < 0.3
    score = np.where(
        rng.random(60_000) < 0.33, 0.5, 0.5 + 1e-9 * (rng.normal(size=60_000) + churned)
    )
    rows = make_score_log_rows({"crowded": zip(churned, score, churned)})
    multi_month_rows = [
        row
        | {"scored_at": row["scored_at"] + dt.timedelta(150 * (row["score_id"] % 4))}
        for row in rows
    ]
    return append_input_file(
        tmp_path_factory.mktemp("crowded"), "score_log", multi_month_rows
    )


@pytest.mark.parametrize("data", ["odd_data", "large_data", "crowded_data"])
def test_approx_monthly_auc_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = index_by_key(
        jobs.approx_roc_auc(spark, data_dir), "model_name", "month_start"
    )
    exact = index_by_key(
        run_statement(data_dir, "exact_monthly_auc"),
        "model_name",
        "month_start",
        "to_date",
    )
    assert set(estimates) == {key[:2] for key in exact}
    for key, row in estimates.items():
        assert row["n_rows"] == exact[*key, False]["n_rows"]
        for column, to_date in (("auc", False), ("auc_to_date", True)):
            assert row[column] == pytest.approx(exact[*key, to_date]["auc"], abs=0.0012)


@pytest.mark.parametrize("data", ["odd_data", "large_data"])
def test_approx_active_customer_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    key_columns = ("month_start", "all_categories", "category")
    estimates = index_by_key(approx_active_customers(spark, data_dir), *key_columns)
    exact = index_by_key(
        run_statement(data_dir, "exact_active_customers"), *key_columns
    )
    assert set(estimates) == set(exact)
    for group, row in exact.items():
        for column in ("buyers", "buyers_3m"):
            assert estimates[group][column] == pytest.approx(
                row[column], rel=0.05, abs=2
            )


@pytest.mark.parametrize("data", ["odd_data", "large_data"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customers_pdf = read_table(data_dir, "customer_records").to_pandas()
    estimates = index_by_key(
        approx_measure_quantiles(spark, data_dir), "churned", "measure", "percentile"
    )
    assert len(estimates) == 2 * 8 * 5
    for (churned, measure, percentile), row in estimates.items():
        values = customers_pdf[measure][customers_pdf.churned == churned].dropna()
        assert row["n_values"] == len(values)
        assert (values < row["estimate"]).sum() <= (percentile / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row["estimate"]).sum() >= (percentile / 100 - 0.001) * len(
            values
        ) - 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.calibrate_scores,
        jobs.bootstrap_metric_intervals,
        jobs.approx_roc_auc,
        approx_active_customers,
        approx_measure_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
