"""Check physical plans for column pruning, predicate pushdown, shuffle counts and the absence of Python UDFs."""

import re

import pytest

from holdfast.cli import discover_jobs
from holdfast.operators.linear_model import LinearModel
from holdfast.operators.preparation import with_features, with_split
from holdfast.sources.inputs import read_customers, read_input
from holdfast.sources.synthetic import generate_synthetic_customers


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "columns", "n_shuffles"),
    [
        ("churn_rate", "churned", 1),
        ("top_churn_categories", "category churned rating purchase_amount", 1),
        (
            "churn_segment_cube",
            "category device payment_method is_member churned purchase_amount",
            2,
        ),
        (
            "rule_risk_scores",
            "customer_id days_since_last_purchase rating returns total_past_purchases",
            0,
        ),
        ("classification_metrics", "score_id model_name prediction churned", 2),
        ("roc_auc_by_model", "score_id model_name score churned", 5),
        ("monthly_churn_flow", "customer_id purchased_at", 4),
        ("approx_active_customers", "customer_id purchased_at category", 2),
        ("csv_rejects", "line_id file_name line_no raw_line", 0),
    ],
)
def test_jobs_prune_columns_limit_shuffles_and_avoid_python_udfs(
    spark, small_data, plan_of, name, columns, n_shuffles
):
    plan = plan_of(discover_jobs()[name](spark, small_data))
    assert get_scanned_columns(plan) == set(columns.split())
    assert count_shuffles(plan) <= n_shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_label_filter_is_pushed_down(spark, small_data, plan_of):
    assert "EqualTo(churned,1)" in plan_of(
        discover_jobs()["churned_customers"](spark, small_data)
    )


def test_csv_line_is_parsed_only_once(spark, small_data, plan_of):
    assert (
        plan_of(discover_jobs()["csv_rejects"](spark, small_data)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_narrow_transformations_do_not_shuffle(spark, small_data, plan_of):
    customers_df = read_customers(spark, small_data)
    model = LinearModel(read_input(spark, small_data, "model_weights"))
    for df in (
        generate_synthetic_customers(spark, 10**12),
        with_split(with_features(customers_df)),
        model.score(customers_df),
    ):
        assert "Exchange" not in plan_of(df)
