import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdfast.operators import classifiers
from holdfast.operators.forecasting import (
    FEATURE_COLUMNS,
    Timeline,
    train_and_evaluate,
    score_snapshots,
)
from holdfast.plans.lifecycle.jobs import forecast_churn_from_purchases
from holdfast.sources.table import read_output
from tests.support import (
    assert_same_rows,
    append_input_file,
    parse_utc,
    ranked_auc,
    collect_dicts,
    run_statement,
)


def test_forecast_reports_metrics_on_out_of_time_test_split(
    spark, training_data, tmp_path
):
    scores_df = forecast_churn_from_purchases(spark, training_data, str(tmp_path))
    assert_same_rows(
        scores_df.drop("probability", "prediction"),
        run_statement(training_data, "snapshot_splits"),
    )
    scores_pdf = scores_df.toArrow().to_pandas()
    train = scores_pdf[scores_pdf.split == "train"]
    test = scores_pdf[scores_pdf.split == "test"]
    assert (
        scores_pdf.probability.between(0, 1).all()
        and (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    )
    assert train.probability.mean() == pytest.approx(train.churned.mean(), abs=0.03)

    report = read_output(spark, str(tmp_path), "forecast_quality").first()
    assert (report.test_date, report.n_train, report.n_test) == (
        test.snapshot_date.max(),
        len(train),
        len(test),
    )
    assert (
        report.auc == pytest.approx(ranked_auc(zip(test.probability, test.churned)))
        and 0.58 < report.auc < 0.8
    )
    assert report.accuracy == pytest.approx((test.prediction == test.churned).mean())
    assert 0 < report.fit_seconds < report.seconds
    latest_df = scores_df.where(
        F.col("snapshot_date") == scores_pdf.snapshot_date.max()
    )
    assert_same_rows(read_output(spark, str(tmp_path), "current_forecast"), latest_df)


def test_model_fits_only_on_train_split_and_scores_rows_with_null_features(
    spark, odd_data
):
    snapshots_df = spark.createDataFrame(
        run_statement(odd_data, "churn_snapshots_from_purchases")
    )
    snapshots_df = snapshots_df.withColumns(
        {
            name: F.expr(f"IF(n_purchases > 1, {name}, NULL)")
            for name in FEATURE_COLUMNS[3:]
        }
    )
    timeline = Timeline.of(snapshots_df)

    def train_and_score(input_df):
        trial = train_and_evaluate(
            input_df, timeline, classifiers.boosted_trees(rounds=2, depth=3)
        )
        return score_snapshots(snapshots_df, timeline, trial).toArrow()

    is_train = timeline.is_train()
    perturbed_columns = {
        name: F.when(is_train, F.col(name)).otherwise(1 - F.col(name))
        for name in (*FEATURE_COLUMNS, "churned")
    }
    expected = train_and_score(snapshots_df)
    assert_same_rows(
        train_and_score(snapshots_df.withColumns(perturbed_columns).repartition(5)),
        expected,
    )
    assert_same_rows(
        expected.drop_columns(["probability", "prediction"]),
        run_statement(odd_data, "snapshot_splits"),
    )
    assert (
        snapshots_df.where("avg_rating IS NULL").count()
        and expected["probability"].null_count == 0
    )


def test_single_class_yields_null_probabilities_and_rerun_overwrites_forecast(
    spark, tmp_path, empty_data
):
    timestamps = enumerate(
        parse_utc("2024-01-01") + dt.timedelta(30 * n) for n in range(12)
    )
    purchases = [
        {
            "purchase_id": n,
            "customer_id": "loyal",
            "purchased_at": ts,
            "received_at": ts,
        }
        for n, ts in timestamps
    ]
    output_dir = f"{tmp_path}/out"
    append_input_file(tmp_path, "return_log", [])
    scores_df = forecast_churn_from_purchases(
        spark, append_input_file(tmp_path, "purchase_log", purchases), output_dir
    )
    rows = collect_dicts(scores_df.orderBy("snapshot_date"))
    assert [row["split"] for row in rows] == ["train"] * 4 + ["gap"] * 2 + ["test"] + [
        "open"
    ] * 3
    assert {(row["probability"], row["prediction"]) for row in rows} == {(None, None)}
    assert [
        read_output(spark, output_dir, name).count()
        for name in ("current_forecast", "forecast_quality")
    ] == [1, 0]
    assert (
        forecast_churn_from_purchases(spark, empty_data, output_dir).dtypes
        == scores_df.dtypes
    )
    assert read_output(spark, output_dir, "current_forecast").count() == 0
