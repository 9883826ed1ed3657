"""Check that optimised per-row operations match their reference implementations."""

from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.columns import rounded
from holdfast.functions.draws import uniform
from holdfast.operators import classifiers
from holdfast.operators.preparation import INPUT_NAMES, prepare
from holdfast.sources.synthetic import generate_synthetic_customers


def test_rounding_matches_spark_round_on_ties_and_extremes(spark):
    extremes = [
        0.0,
        -0.0,
        -0.001,
        1.005,
        2.675,
        4.9e-324,
        1.7e308,
        float("inf"),
        float("-inf"),
        float("nan"),
        None,
    ]
    near_ties = [
        (F.col("id") - 10_000) / scale + offset
        for scale in (1e3, 1e5)
        for offset in (0.0, 1e-13, 1e9)
    ]
    mixed_magnitudes = (uniform("id", "digits") - 0.5) * F.pow(
        F.lit(10.0), F.col("id") % 24 - 4
    )
    values_df = spark.range(20_000).select(
        F.explode(F.array(*near_ties, mixed_magnitudes, *map(F.lit, extremes))).alias(
            "x"
        )
    )
    for decimals in (2, 4):
        actual, expected = (
            round_fn(F.col("x"), decimals).cast("string")
            for round_fn in (rounded, F.round)
        )
        assert values_df.where(~actual.eqNullSafe(expected)).count() == 0


def test_locality_sort_key_matches_multi_column_sort(spark):
    prepared_df = checkpoint(prepare(generate_synthetic_customers(spark, 3_000))[1])
    sort_columns = [
        F.col("features")[INPUT_NAMES.index(name)]
        for name in classifiers.SORT_KEY_INPUTS
    ]
    actual, expected = (
        prepared_df.orderBy(*keys, "customer_id").collect()
        for keys in ([classifiers.locality_sort_key()], sort_columns)
    )
    assert actual == expected
