"""Test that jobs on large logs minimize shuffle volume and stay exact with ties, skewed keys and edge cases."""

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import evaluation, purchases, uncertainty
from holdfast.operators.ordering import (
    BAND_COL,
    ON_BOUNDARY_COL,
    TASK_COL,
    with_range_bands,
)
from holdfast.operators.reports import stack_segments
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_input_file,
    make_df,
    parse_utc,
    run_statement,
)

N = 30_000
SEGMENT_KEYS = ["model_name", "dimension", "segment"]


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[set[str], int]]:
    """Run the query and return the column names and row count of each shuffle."""

    def walk_shuffles(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node_type.endswith("QueryStageExec"):
            yield from walk_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from walk_shuffles(node.children().apply(i))

    df.collect()
    return list(walk_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(num_rows for _, num_rows in collect_shuffle_metrics(df))


@pytest.fixture(scope="module")
def fine_scores(spark) -> DataFrame:
    """Return scores from two models on the same cases, with almost no ties."""
    return spark.range(N, numPartitions=4).selectExpr(
        "id AS score_id",
        "string(id % 2) AS model_name",
        "string(id div 2) AS customer_id",
        "timestamp_seconds(0) AS scored_at",
        "pmod(hash(id), 1000000000) / 1e9 AS score",
        "int(id % 5 = 0) AS prediction",
        "int(id div 2 % 3 = 0) AS churned",
    )


@pytest.fixture(scope="module")
def odd_scores() -> list[dict]:
    """Return a synthetic score log with extreme and tied scores, null models and customers, and duplicate rows."""
    rng = random.Random(7)
    edge_values = [
        0.0,
        -0.0,
        0.5,
        0.5,
        math.nextafter(0.5, 1),
        -math.inf,
        math.inf,
        math.nan,
    ]
    rows = [
        {
            "score_id": n,
            "model_name": rng.choice(["a", "b", None]),
            "customer_id": None if n % 50 == 0 else f"c{rng.randrange(500)}",
            "scored_at": parse_utc("2024-03-04"),
            "score": rng.choice(
                [rng.choice(edge_values), rng.random(), round(rng.random(), 2)]
            ),
            "prediction": rng.choice([0, 1, None]),
            "churned": rng.randrange(2),
        }
        for n in range(6_000)
    ]
    return rows + rows[:100]


def assert_auc_matches_unbinned_scores(labeled_df: DataFrame, dimensions: dict) -> None:
    actual = evaluation.compute_segment_metrics(labeled_df, dimensions)
    expected = evaluation.compute_roc_auc(
        stack_segments(labeled_df, dimensions), SEGMENT_KEYS
    )
    assert index_by_key(
        actual.select(*SEGMENT_KEYS, "auc"), *SEGMENT_KEYS
    ) == index_by_key(expected.select(*SEGMENT_KEYS, "auc"), *SEGMENT_KEYS)


def test_range_bands_preserve_order_and_balance_skewed_values(fine_scores):
    skewed_df = fine_scores.withColumn(
        "score", F.when(F.col("score_id") % 2 == 0, 0.5).otherwise(F.col("score"))
    )
    bands_pdf = (
        with_range_bands(skewed_df, "score", "score_id", 20)
        .select("score", BAND_COL, ON_BOUNDARY_COL, TASK_COL)
        .toArrow()
        .to_pandas()
    )
    assert bands_pdf.sort_values("score")[BAND_COL].is_monotonic_increasing
    assert (
        bands_pdf[~bands_pdf[ON_BOUNDARY_COL]]
        .groupby(BAND_COL)[TASK_COL]
        .nunique()
        .max()
        == 1
    )
    assert bands_pdf[TASK_COL].value_counts().max() < 2 * N / 20


@pytest.mark.parametrize(
    ("decimals", "most_rows"), [(9, 1.5 * N), (1, 0.1 * N)], ids=["fine", "coarse"]
)
def test_scores_are_not_shuffled_per_dimension(fine_scores, decimals, most_rows):
    labeled_df = fine_scores.withColumn("score", F.round("score", decimals))
    dimensions = {f"bit {bit}": F.getbit("score_id", F.lit(bit)) for bit in range(1, 4)}
    assert (
        count_shuffled_rows(evaluation.compute_segment_metrics(labeled_df, dimensions))
        < most_rows
    )
    assert_auc_matches_unbinned_scores(labeled_df, dimensions)


def test_segment_auc_is_exact_on_edge_cases(spark, odd_scores):
    overrides = [
        {"score": None},
        {"churned": None},
        {"churned": 2},
        {"score_id": None},
        {"score": 0.25},
    ]
    scores_df = make_df(
        spark,
        "score_log",
        odd_scores
        + [row | override for row in odd_scores[:40] for override in overrides],
    )
    assert_auc_matches_unbinned_scores(
        scores_df,
        {"initial": F.substring("customer_id", 1, 2), "score": F.col("score") > 0.3},
    )


@pytest.mark.parametrize(
    ("score", "most_rows"),
    [("score", 2.1 * N), ("0.5D", 1.1 * N)],
    ids=["fine", "constant"],
)
def test_paired_scores_are_shuffled_at_most_once_for_ranking(
    fine_scores, score, most_rows
):
    assert (
        count_shuffled_rows(
            uncertainty.run_delong_tests(fine_scores.withColumn("score", F.expr(score)))
        )
        < most_rows
    )


def test_placement_partitions_are_balanced_despite_score_skew(fine_scores):
    score_expr = "if(score_id % 5 = 0, 0.5D, score) AS score"
    cases_df = fine_scores.selectExpr(
        "'a' model_a",
        "'b' model_b",
        "0 side",
        "score_id case_id",
        "churned",
        score_expr,
    )
    partition_sizes = (
        uncertainty._with_placements(cases_df, 20)
        .groupBy(F.spark_partition_id())
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(partition_sizes) == N and max(partition_sizes) < 1.5 * N / 20


def test_paired_comparison_matches_sql_on_edge_cases(spark, odd_scores, tmp_path):
    # A null model name sorts first, as does an empty name in the SQL statement.
    filled_rows = [row | {"model_name": row["model_name"] or ""} for row in odd_scores]
    actual = uncertainty.run_delong_tests(
        make_df(spark, "score_log", odd_scores), scores_per_task=500
    )
    assert_same_rows(
        actual.fillna(""),
        run_statement(
            append_input_file(tmp_path, "score_log", filled_rows),
            "paired_model_comparison",
        ),
    )


def purchase_log(spark, num_rows: int, purchase_id_expr: str = "id") -> DataFrame:
    """Build a purchase log for 100 customers. Rows that share a purchase ID are exact duplicates."""
    ids_df = spark.range(num_rows, numPartitions=4).selectExpr(
        f"{purchase_id_expr} AS purchase_id"
    )
    purchases_df = ids_df.selectExpr(
        "*",
        "string(purchase_id % 100) customer_id",
        "timestamp_seconds(purchase_id) purchased_at",
    )
    return purchases_df.unionByName(
        make_df(spark, "purchase_log", []), allowMissingColumns=True
    )


def test_purchases_are_shuffled_once_with_pruned_columns(spark):
    returns_df = spark.range(0, N, 20).toDF("purchase_id")
    shuffle_metrics = collect_shuffle_metrics(
        purchases.customer_records(purchase_log(spark, N), returns_df)
    )
    assert [columns for columns, num_rows in shuffle_metrics if num_rows > N / 10] == [
        {"purchase_id", "customer_id", "details"}
    ]


def test_heavily_duplicated_rows_are_deduplicated_before_any_shuffle(spark):
    purchases_df = purchase_log(spark, 200_000, "least(id, 999)")
    customers_df = purchases.customer_records(
        purchases_df, purchases_df.select("purchase_id")
    )
    assert (
        max(num_rows for _, num_rows in collect_shuffle_metrics(customers_df)) < 1_010
    )
    assert {
        (row.total_past_purchases, row.returns) for row in customers_df.collect()
    } == {(9, 10)}


def test_distinct_purchases_with_shared_or_null_ids_are_counted_separately(spark):
    def purchase(
        purchase_id: int | None, customer_id: str | None, day: int | None, **details
    ) -> dict:
        purchased_at = day and parse_utc(f"2024-01-0{day}")
        return {
            "purchase_id": purchase_id,
            "customer_id": customer_id,
            "purchased_at": purchased_at,
            **details,
        }

    purchase_rows = [
        purchase(1, "a", 1, quantity=3),
        purchase(1, "a", 1, rating=3),
        purchase(2, "a", 2, purchase_amount=-0.0),
        purchase(1, "b", 3),
        purchase(None, "", 4, purchase_amount=1.0),
        purchase(None, "", 5, purchase_amount=2.0),
        purchase(3, None, 9),
        purchase(4, "c", None),
    ]
    returns_df = make_df(
        spark,
        "return_log",
        [{"purchase_id": purchase_id} for purchase_id in (1, 1, 4, 99, None)],
    )
    customers_by_id = index_by_key(
        purchases.customer_records(
            make_df(spark, "purchase_log", purchase_rows * 2), returns_df
        ),
        "customer_id",
    )
    columns = [
        "purchase_amount",
        "days_since_last_purchase",
        "total_past_purchases",
        "returns",
    ]
    actual = {
        customer_id: [row[column] for column in columns]
        for customer_id, row in customers_by_id.items()
    }
    assert actual == {"a": [0.0, 3, 2, 2], "b": [None, 2, 0, 1], "": [2.0, 0, 1, 0]}
    assert math.copysign(1, customers_by_id["a"]["purchase_amount"]) == 1
