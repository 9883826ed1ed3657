"""Tests that flattened tree ensembles produce the same scores as MLlib."""

import numpy as np
import pytest
from py4j.java_gateway import JavaMember
from pyspark.ml.functions import vector_to_array

from holdfast.execution import checkpoint
from holdfast.operators import classifiers, ensembles
from holdfast.operators.preparation import prepare
from holdfast.sources.synthetic import generate_synthetic_customers


@pytest.fixture(scope="module")
def prepared(spark):
    return checkpoint(prepare(generate_synthetic_customers(spark, 2_000))[1])


@pytest.fixture(scope="module", params=["forest", "boosting"])
def model(request, prepared):
    estimators = {
        "forest": classifiers.random_forest(20, 8),
        "boosting": classifiers.boosted_trees(9, 4),
    }
    return classifiers.fit(estimators[request.param], prepared)


def score_with_mllib(model, df, *key_cols: str) -> list:
    predictions_df = model.transform(df.select("*", classifiers.feature_vector()))
    score_cols = (
        vector_to_array(predictions_df[name])[1]
        for name in ("rawPrediction", "probability")
    )
    return sorted(map(tuple, predictions_df.select(*key_cols, *score_cols).collect()))


def collect_scores(model, df) -> list:
    return sorted(
        map(
            tuple,
            classifiers.score(model, df)
            .select("customer_id", "raw_score", "probability")
            .collect(),
        )
    )


def test_flattened_tree_scores_match_mllib(model, prepared, monkeypatch):
    expected = score_with_mllib(model, prepared, "customer_id")
    monkeypatch.setattr(type(model), "_transform", None)
    assert collect_scores(model, prepared) == expected


def test_trees_over_max_depth_are_scored_without_flattening(
    spark, model, prepared, monkeypatch
):
    monkeypatch.setattr(ensembles, "MAX_FLAT_DEPTH", 2)
    assert ensembles.flatten_ensemble(spark, model) is None
    assert collect_scores(model, prepared) == score_with_mllib(
        model, prepared, "customer_id"
    )


def test_scoring_avoids_feature_vectors_and_py4j_overload_resolution(
    model, prepared, monkeypatch
):
    original_call = JavaMember.__call__
    called_methods = set()
    monkeypatch.setattr(
        JavaMember,
        "__call__",
        lambda self, *args: called_methods.add(self.name) or original_call(self, *args),
    )
    monkeypatch.setattr(classifiers, "feature_vector", None)
    assert (
        len(collect_scores(model, prepared)) == prepared.count()
        and "udf" not in called_methods
    )
