"""Fitted models have no fixed expected output, so they are tested on holdout performance and invariants."""

import datetime as dt
import math
import time
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from holdfast.execution import checkpoint
from holdfast.operators import classifiers
from holdfast.operators.preparation import INPUT_NAMES, prepare, side
from holdfast.sources.inputs import read_customers
from tests.support import assert_same_rows, make_small_candidate_models

CHURN_RISK_FEATURES = {
    "is_inactive",
    "days_since_last_purchase",
    "rating",
    "is_low_rating",
    "returns",
    "is_high_returner",
}


@pytest.fixture(scope="module")
def prepared(spark, small_data, odd_data):
    """Return prepared features for the union of regular and edge-case customers."""
    edge_case_df = read_customers(spark, odd_data).withColumn(
        "customer_id", F.concat(F.lit("ODD_"), "customer_id")
    )
    return checkpoint(prepare(read_customers(spark, small_data).union(edge_case_df))[1])


@pytest.mark.parametrize(
    "name", [classifiers.REGRESSION, classifiers.FOREST, classifiers.BOOSTING]
)
def test_scores_are_independent_of_test_labels_and_row_order(prepared, name):
    flipped_df = prepared.withColumn(
        "churned",
        F.when(F.col("split") == "test", 1 - F.col("churned")).otherwise(
            F.col("churned")
        ),
    )

    def fit_and_score(df):
        model = classifiers.fit(make_small_candidate_models()[name], side(df, "train"))
        return classifiers.score(model, df).select("customer_id", "raw_score")

    assert_same_rows(
        fit_and_score(prepared),
        fit_and_score(
            flipped_df.repartition(5).sortWithinPartitions(F.desc("customer_id"))
        ),
    )
