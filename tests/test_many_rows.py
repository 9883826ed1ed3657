"""End-to-end tests above the rows-per-task limit: scores must match MLlib without using Python workers."""

import datetime as dt

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.draws import uniform
from holdfast.operators import classifiers, forecasting
from holdfast.settings import ROWS_PER_TASK
from holdfast.sources.synthetic import generate_synthetic_customers


@pytest.fixture
def in_blocks(spark, session_settings, monkeypatch):
    """Return a callback that forces 3,000 rows onto the large-input path while keeping the same two tasks."""

    def enable_block_mode() -> None:
        session_settings({ROWS_PER_TASK.key: "2000"})
        monkeypatch.setattr(RDD, "mapPartitionsWithIndex", None)
        monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)

    return enable_block_mode


def probabilities(scored_df) -> np.ndarray:
    return scored_df.toArrow().sort_by("customer_id")["probability"].to_numpy()


def test_boosted_model_matches_mllib_after_save_and_load(spark, in_blocks, tmp_path):
    customers_df = checkpoint(generate_synthetic_customers(spark, 3_000))
    estimator = classifiers.boosted_trees(rounds=12, depth=2)
    expected = probabilities(
        classifiers.ChurnModel.fit(estimator, customers_df).score(customers_df)
    )
    in_blocks()
    classifiers.ChurnModel.fit(estimator, customers_df).save(f"{tmp_path}/model")
    actual = probabilities(
        classifiers.ChurnModel.load(spark, f"{tmp_path}/model").score(customers_df)
    )
    assert actual == pytest.approx(expected, abs=1e-10)


def test_forecast_with_null_features_matches_mllib(spark, in_blocks):
    random_features = {
        name: uniform("id", name) for name in forecasting.FEATURE_COLUMNS
    }
    snapshots_df = spark.range(3_300).select(
        F.when(F.col("id") < 3_000, dt.date(2024, 1, 31))
        .otherwise(dt.date(2024, 6, 30))
        .alias("snapshot_date"),
        F.col("id").cast("string").alias("customer_id"),
        (uniform("id", "label") < random_features["avg_rating"])
        .cast("int")
        .alias("churned"),
        *(F.when(u > 0.2, u).alias(name) for name, u in random_features.items()),
    )
    timeline = forecasting.Timeline.of(snapshots_df)

    def train_and_score() -> np.ndarray:
        trial = forecasting.train_and_evaluate(
            snapshots_df, timeline, classifiers.boosted_trees(rounds=3, depth=3)
        )
        return probabilities(forecasting.score_snapshots(snapshots_df, timeline, trial))

    expected = train_and_score()
    in_blocks()
    assert train_and_score() == pytest.approx(expected, abs=1e-10)


def test_saved_random_forest_preserves_trees_and_feature_importances(
    spark, in_blocks, monkeypatch, tmp_path
):
    customers_df = checkpoint(generate_synthetic_customers(spark, 3_000))
    estimator = classifiers.random_forest(trees=100, depth=3)
    expected = classifiers.ChurnModel.fit(estimator, customers_df).classifier
    in_blocks()
    original_fit = type(estimator)._fit
    mllib_row_counts = []
    monkeypatch.setattr(
        type(estimator),
        "_fit",
        lambda self, df: mllib_row_counts.append(df.count()) or original_fit(self, df),
    )
    classifiers.save_classifier(
        classifiers.ChurnModel.fit(estimator, customers_df).classifier,
        f"{tmp_path}/forest",
    )
    actual = classifiers.load_classifier(f"{tmp_path}/forest")
    assert (
        mllib_row_counts == [1]
        and actual.featureImportances == expected.featureImportances
    )
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
