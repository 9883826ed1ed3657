"""Tests for the operators that distribute large groups and hot keys across tasks."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small
from holdfast.operators import calibration, changes, classifiers, uncertainty
from holdfast.operators.lookup import TextLookup
from holdfast.operators.ordering import (
    SLICE_COL,
    with_row_numbers,
    running_totals,
    with_range_slices,
)
from holdfast.operators.preparation import prepare
from holdfast.operators.skew import SALT_COL, find_hot_keys, skewed_lookup_join
from holdfast.settings import MAX_TRAINING_ROWS, MIN_TASKS, ROWS_PER_TASK
from holdfast.sources.inputs import read_stream_snapshot, read_customers, read_input
from holdfast.sources.local import create_local_df
from tests.odd_tables import GUEST_CUSTOMER_ID
from tests.support import assert_same_rows, run_statement

N = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 'hot', a sixth are null, and the rest are rare."""
    remainder = F.col("id") % 6
    key = F.when(remainder < 2, "hot").when(
        remainder > 2, (F.col("id") % 500).cast("string")
    )
    return spark.range(N).select(
        "id", key.alias("key"), F.pmod(F.hash("id"), 50).alias("value")
    )


def get_largest_partition_fraction(df, partition_col) -> float:
    return (
        df.groupBy(partition_col.alias("part")).count().agg(F.max("count")).first()[0]
        / N
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize(
    "coalesced", ["false", "true"], ids=["many slices", "one slice"]
)
def test_row_numbers_and_running_totals_match_window_functions(
    skewed, session_settings, by, coalesced
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesced})
    order_by = [F.desc("value"), "id"]
    group_window = Window.partitionBy(*by)
    ordered_window = Window.partitionBy(*by).orderBy(*order_by)
    assert_same_rows(
        with_row_numbers(skewed, by, order_by),
        skewed.withColumns(
            {
                "place": F.row_number().over(ordered_window).cast("bigint"),
                "group_size": F.count("*").over(group_window),
            }
        ),
    )
    assert_same_rows(
        running_totals(skewed, by, order_by, ["value"]),
        skewed.withColumns(
            {
                "cum_value": F.sum("value").over(ordered_window),
                "all_value": F.sum("value").over(group_window),
            }
        ),
    )


def test_range_slices_split_hot_key(skewed):
    assert (
        get_largest_partition_fraction(
            with_range_slices(skewed, ["key"], ["value", "id"]), F.col(SLICE_COL)
        )
        < 0.2
    )


def test_streaming_lookup_salts_hot_keys_from_snapshot(spark, tmp_path):
    category = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 500).cast("string")
    )
    spark.range(300_000).select("id", category.alias("category")).write.parquet(
        f"{tmp_path}/in"
    )
    snapshot_df = spark.read.parquet(f"{tmp_path}/in")
    lookup_df = create_local_df(
        spark,
        [("category", "hot", 2.0)],
        "column_name string, text_value string, value double",
    )
    lookup = TextLookup(lookup_df, max_inline=0, max_broadcast_bytes=0)
    output_cols = {"category": "weight"}
    stream_df = lookup.attach(
        spark.readStream.schema(snapshot_df.schema).parquet(f"{tmp_path}/in"),
        output_cols,
        like=snapshot_df,
    )
    assert SALT_COL in stream_df._jdf.queryExecution().analyzed().toString()
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    weight_counts_df = spark.read.parquet(f"{tmp_path}/out").groupBy("weight").count()
    assert dict(weight_counts_df.collect()) == {2.0: 100_000, None: 200_000}
    assert (
        find_hot_keys(
            read_stream_snapshot(spark, str(tmp_path), "scoring_requests"), "category"
        )
        == []
    )


def test_detects_hot_keys_and_salted_join_reduces_skew(spark, skewed):
    hot_keys = find_hot_keys(skewed, "key", min_rows=500)
    assert hot_keys == ["hot", None]
    lookup_df = create_local_df(
        spark,
        [("hot", "guest"), ("3", "three"), ("unused", "nobody")],
        "key string, name string",
    )
    unsalted_df = skewed.join(lookup_df, "key", "left")
    salted_df = skewed_lookup_join(skewed, lookup_df, "key", hot_keys)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_largest_partition_fraction(salted_df, F.spark_partition_id())
        < 0.25
        < get_largest_partition_fraction(unsalted_df, F.spark_partition_id())
    )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_broadcasts_only_within_size_threshold(skewed, max_bytes, is_broadcast, capsys):
    skewed.join(broadcast_if_small(skewed.select("id"), max_bytes), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_joined_lookup_matches_inlined_lookup(spark, skewed):
    lookup_df = create_local_df(
        spark,
        [("key", "hot", 1.5), ("key", "3", 2.5), ("other", "4", 9.0)],
        "column_name string, text_value string, value double",
    )
    inlined = TextLookup(lookup_df)
    joined = TextLookup(lookup_df, max_inline=2)
    assert inlined.sizes() == joined.sizes() == {"key": 2, "other": 1}
    assert_same_rows(
        joined.attach(skewed, {"key": "found"}),
        inlined.attach(skewed, {"key": "found"}),
    )


def test_lookup_strategy_is_chosen_per_column_by_size(spark, skewed, capsys):
    rows = [("key", str(n), float(n)) for n in range(300)] + [("other", "a", 9.0)]
    lookup_df = create_local_df(
        spark, rows, "column_name string, text_value string, value double"
    )
    input_df = skewed.withColumn("other", F.lit("a"))
    output_cols = {"key": "first", "other": "second"}
    broadcast_join_df = TextLookup(lookup_df).attach(input_df, output_cols)
    broadcast_join_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Join") == plan.count("BroadcastHashJoin") == 1
        and "hashpartitioning" not in plan
    )
    assert_same_rows(
        TextLookup(lookup_df, max_broadcast_bytes=0).attach(input_df, output_cols),
        broadcast_join_df,
    )


def test_keys_filling_half_an_average_partition_are_hot(spark):
    df = spark.range(1_600).select(
        F.when(F.col("id") < 1_500, F.col("id") % 15)
        .otherwise(F.col("id"))
        .alias("key")
    )
    assert sorted(find_hot_keys(df, "key", min_rows=1)) == list(range(15))


@pytest.mark.parametrize("scores_per_slice", [1_000, 100_000])
def test_isotonic_calibration_pools_increasing_run_with_high_weight_violator(
    spark, scores_per_slice
):
    n = 40_000
    score_counts_pdf = pd.DataFrame(
        {"score": range(n + 1), "n_rows": [n] * n + [n**3], "n_churned": [*range(n), 0]}
    )
    assert (
        calibration._make_pav_function()(score_counts_pdf).pool.tolist()
        == [0] + [1] * n
    )
    labeled_df = spark.range(3_000).selectExpr(
        "'m' AS model_name",
        "id / 3000 AS score",
        "int(id >= 1000 AND id < 2000) AS churned",
    )
    calibrated_df = calibration.isotonic_calibration(labeled_df, scores_per_slice // 10)
    assert sorted(
        map(tuple, calibrated_df.groupBy("calibrated").count().collect())
    ) == [(0.0, 1_000), (0.5, 2_000)]


def test_training_set_respects_task_count_and_row_limit_settings(
    spark, training_data, session_settings
):
    _, prepared_df = prepare(read_customers(spark, training_data))
    assert [
        classifiers.get_task_count(spark, n) for n in (10, 3_000_000, 3 * 10**11)
    ] == [2, 10, 10**6]
    session_settings(
        {ROWS_PER_TASK.key: "400", MIN_TASKS.key: "1", MAX_TRAINING_ROWS.key: "2000"}
    )
    with classifiers.training_set(
        prepared_df, [classifiers.random_forest()]
    ) as train_df:
        assert train_df.rdd.getNumPartitions() == 5 and 1_800 < train_df.count() < 2_200


def test_sliced_history_of_hot_customers_matches_sql(spark, odd_data):
    history_df = changes.history(
        read_customers(spark, odd_data),
        read_input(spark, odd_data, "customer_updates"),
        [GUEST_CUSTOMER_ID, "NEW_3"],
    )
    assert_same_rows(history_df, run_statement(odd_data, "customer_history"))


def test_delong_bounds_partition_size_without_changing_results(spark, monkeypatch):
    labeled_df = spark.range(N).selectExpr(
        "id AS score_id",
        "string(id % 2) AS model_name",
        "string(id div 2) AS customer_id",
        "timestamp_seconds(0) AS scored_at",
        "int(id div 2 % 3 = 0) AS churned",
        "if(id % 2 = 0, 0.5D, pmod(hash(id), 50) / 50) AS score",
    )
    expected_df = uncertainty.run_delong_tests(labeled_df)
    captured_dfs = []
    monkeypatch.setattr(
        uncertainty,
        "running_totals",
        lambda *args: captured_dfs.append(running_totals(*args)) or captured_dfs[0],
    )
    assert_same_rows(
        uncertainty.run_delong_tests(labeled_df, scores_per_task=200), expected_df
    )
    assert (
        get_largest_partition_fraction(captured_dfs[0], F.spark_partition_id()) * N
        < 400
    )
