"""Edge-case tests for the jobs, using small synthetic datasets and hand-calculated expected results."""

import datetime as dt
import math

import pytest

from holdfast.cli import discover_jobs
from tests.support import customer, append_input_file, parse_utc, collect_dicts

BASE_DATE = dt.date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job and return the selected columns as sorted tuples. Input tables accumulate across calls in a test."""

    def run_job(
        job: str, columns: str | None = None, where: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        for table_name, rows in tables.items():
            append_input_file(tmp_path, table_name, rows)
        rows = discover_jobs()[job](spark, str(tmp_path)).where(where)
        return round_and_sort_rows(
            *(
                tuple(row.values())
                for row in collect_dicts(
                    rows.select(columns.split() if columns else "*")
                )
            )
        )

    return run_job


def round_and_sort_rows(*rows: tuple) -> list[tuple]:
    rounded = [
        tuple(
            round(value, 9) + 0 if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    return sorted(rounded, key=lambda row: [(value is None, value) for value in row])


def make_customers(columns: str, *rows: tuple) -> list[dict]:
    return [
        customer(f"c{i}", **dict(zip(columns.split(), row)))
        for i, row in enumerate(rows, start=1)
    ]


def scores(*rows: tuple, model: str = "m", first_id: int = 0) -> list[dict]:
    """Build score log records from ``(score, churned)`` pairs. The nth row has the same customer ID for every model."""
    return [
        {
            "score_id": first_id + i,
            "model_name": model,
            "customer_id": f"c{i}",
            "scored_at": parse_utc("2024-01-31T23:59"),
        }
        | {"score": score, "prediction": int(score >= 0.5), "churned": churned}
        for i, (score, churned) in enumerate(rows, start=1)
    ]


def date_for_day(day_offset: int) -> dt.date:
    return BASE_DATE + dt.timedelta(day_offset)


def make_purchase(
    purchase_id: int,
    customer_id: str | None,
    day_offset: int,
    received: int | None = None,
    **extra_fields,
) -> dict:
    timestamps = {
        "purchased_at": parse_utc(f"{date_for_day(day_offset)}T23:30"),
        "received_at": parse_utc(f"{date_for_day(received or day_offset)}T23:45"),
    }
    return {
        "purchase_id": purchase_id,
        "customer_id": customer_id,
        **timestamps,
        **extra_fields,
    }


def make_return(return_id: int, purchase_id: int, received: int = 0) -> dict:
    return {
        "return_id": return_id,
        "purchase_id": purchase_id,
        "received_at": parse_utc(str(date_for_day(received))),
    }


def test_schema_inference_picks_narrowest_type_from_valid_rows(run):
    raw_lines = [
        "a,b,c,d,e",
        "2147483647,2147483648,1,2024-02-29,",
        "-1,1,1e3,2023-02-29,",
        "a,b,c,d,e",
        "x,y",
        "",
    ]
    line_records = [
        {"line_id": n, "file_name": "f", "line_no": n, "raw_line": line}
        for n, line in enumerate(raw_lines, start=1)
    ]
    assert run(
        "infer_csv_schema",
        "column_name data_type n_rows n_empty",
        customer_csv_lines=line_records,
    ) == [
        ("a", "int", 2, 0),
        ("b", "bigint", 2, 0),
        ("c", "double", 2, 0),
        ("d", "string", 2, 0),
        ("e", "string", 2, 2),
    ]


def test_profiles_and_statistics_skip_nulls_but_not_empty_strings(run):
    rows = make_customers(
        "gender age rating quantity",
        ("", 20, 3, None),
        ("f", 30, None, None),
        ("F", 70, None, None),
        (None, None, None, None),
    )
    profile = run(
        "table_profile",
        "position n_rows n_null n_distinct",
        "column_name = 'gender'",
        customer_records=rows,
    )
    assert profile == [(3, 4, 1, 3)]
    assert run(
        "describe_measures", where="measure IN ('age', 'rating', 'quantity')"
    ) == round_and_sort_rows(
        ("age", 3, 40.0, math.sqrt(700), 20.0, 70.0),
        ("quantity", 0, *[None] * 4),
        ("rating", 1, 3.0, None, 3.0, 3.0),
    )


def test_segment_reports_keep_null_groups_and_round_half_up(run):
    rows = make_customers(
        "category device is_member churned age purchase_amount",
        ("A", "x", 1, 1, 20, 1.0),
        ("A", "x", 1, 0, 21, 1.25),
        ("A", None, 1, 0, 20, None),
        (None, None, 0, 0, 20, 7.0),
        (None, "x", None, 0, 20, 7.0),
        ("a", "x", 0, None, 50, 3.0),
    )
    assert run("churned_customers", "customer_id age", customer_records=rows) == [
        ("c1", 20)
    ]
    assert run("churn_distribution") == [(0, 4), (1, 1), (None, 1)]
    assert run("churn_by_category") == [
        ("A", 3, 0.333, 4, 1.13),
        ("a", 1, None, 4, 3),
        (None, 2, 0, 4, 7),
    ]
    assert run("churn_by_device") == [("x", 4, 0.333), (None, 2, 0)]
    assert run("churn_by_membership") == [
        (0, 2, 0, 5),
        (1, 3, 0.333, 1.13),
        (None, 1, 0, 7),
    ]
    assert run("churned_vs_retained", "churned avg_age") == [
        (0, 20.3),
        (1, 20),
        (None, 50),
    ]
    overall = run(
        "explore_customers",
        "segment total n_churned churned_share churn_rate",
        "report = 'overall'",
    )
    assert overall == round_and_sort_rows(("all", 6, 1, 1 / 6, 0.2))
    cube = run("churn_segment_cube", "rolled_up category total", "rolled_up IN (7, 15)")
    assert cube == [(7, "A", 3), (7, "a", 1), (7, None, 2), (15, None, 6)]


def test_missing_months_do_not_extend_trailing_rate_window(run):
    monthly_labels = [
        (2023, 2, 1),
        (2023, 11, 1),
        (2024, 1, 0),
        (2024, 2, 0),
        (2024, 2, 1),
        (2024, 3, None),
    ]
    rows = make_customers(
        "purchase_date churned",
        *((dt.date(year, month, 1), label) for year, month, label in monthly_labels),
    )
    assert run("churn_trend_by_month", customer_records=rows) == round_and_sort_rows(
        (2023, 2, 1, 1, 1.0, 1.0, None),
        (2023, 11, 1, 1, 1.0, 1.0, None),
        (2024, 1, 1, 0, 0.0, 0.5, None),
        (2024, 2, 2, 1, 0.5, 1 / 3, 1.0),
    )


def test_inactivity_threshold_boundaries_at_60_and_90_days(run):
    rows = make_customers(
        "days_since_last_purchase churned",
        (59, 0),
        (60, 0),
        (90, 0),
        (91, 0),
        (91, 1),
        (None, 1),
        (90, None),
    )
    churn_by_flag = run(
        "churn_by_risk_flags",
        "is_inactive total lift churn_share",
        customer_records=rows,
    )
    assert churn_by_flag == [(0, 4, 0.75, 0.5), (1, 2, 1.5, 0.5)]
    assert run(
        "inactivity_cutoff_sweep", where="cutoff BETWEEN 89 AND 91"
    ) == round_and_sort_rows(
        (89, 3, 1, 1 / 3, 1.0, 0.0),
        (90, 2, 1, 0.5, 1.0, 0.0),
        (91, 0, 0, None, 0.0, 0.2),
    )
    audience = run("reengagement_audience", "priority customer_id risk")
    assert audience == [(1, "c4", 0.3), (2, "c2", 0), (3, "c3", 0), (4, "c7", 0)]


def test_tied_scores_split_across_deciles_in_lexicographic_id_order(run):
    # IDs sort lexicographically (c1, c10, c11, c12, c2, ...). With 12 rows, deciles 1 and 6 get two rows each.
    rows = make_customers("purchase_amount", *((float(n),) for n in range(1, 13)))
    assert run(
        "engagement_deciles",
        "decile total avg_purchase min_score",
        customer_records=rows,
    ) == [
        (decile, 2 if decile in (1, 6) else 1, mean, 8.05)
        for decile, mean in enumerate([5.5, 11, 12, 2, 3, 4.5, 6, 7, 8, 9], start=1)
    ]


def test_chi_square_and_correlation_of_2x2_contingency_table(run):
    rows = make_customers(
        "is_member churned", *[(1, 1)] * 3, (1, 0), (0, 1), *[(0, 0)] * 3, (None, 1)
    )
    assert run(
        "segment_significance",
        where="dimension IN ('is_member', 'gender')",
        customer_records=rows,
    ) == [("gender", 9, 1, None, None, None), ("is_member", 8, 2, 2, 1, 0.5)]
    correlations = run(
        "input_correlations",
        where="input_a = 'churned' AND input_b IN ('is_member', 'rating')",
    )
    assert correlations == [
        ("churned", "is_member", 8, 0.5),
        ("churned", "rating", 8, None),
    ]


def test_evaluation_metrics_handle_tied_scores_and_duplicate_records(run):
    score_log = scores((1.0, 1), (0.3, 0), (0.3, 1), (0.3, 0), (0.2, 0))
    assert run(
        "threshold_curve",
        "threshold tp fp churn_f1 is_best",
        score_log=score_log + score_log[:2],
    ) == round_and_sort_rows(
        (0.2, 2, 3, 4 / 7, False), (0.3, 2, 2, 2 / 3, False), (1.0, 1, 0, 2 / 3, True)
    )
    gains = run("gains_by_decile", "decile lift captured")
    assert gains == [(1, 2.5, 0.5), (3, 0, 0.5), (5, 2.5, 1), (7, 0, 1), (9, 0, 1)]
    calibration_bands = run("calibration_report", "band n_rows brier calibration_error")
    assert calibration_bands == round_and_sort_rows(
        (2, 1, 0.04, 0.06), (3, 3, 0.67 / 3, 0.06), (9, 1, 0.0, 0.06)
    )
    customers = make_customers("device", ("x",), ("x",))
    dimension_filter = "dimension IN ('device', 'month')"
    assert run(
        "model_quality_by_segment",
        "segment n_rows auc accuracy",
        dimension_filter,
        customer_records=customers,
    ) == round_and_sort_rows(
        ("x", 2, 1.0, 1.0), (None, 3, 0.75, 2 / 3), ("2024-01", 5, 5 / 6, 0.8)
    )


def test_paired_comparison_uses_only_cases_scored_by_both_models(run):
    model_a_scores = scores((0.9, 1), (0.8, 1), (0.2, 0), (0.1, 0), (0.0, 1), model="a")
    # Model b's DeLong placement values are 1 and 1/4 for the churned cases, and 1/2 and 3/4 for the retained ones.
    model_b_scores = scores(
        (0.9, 1), (0.3, 1), (0.5, 0), (0.3, 0), model="b", first_id=10
    )
    standard_error = math.sqrt(0.75**2 / 2 / 2 + 0.25**2 / 2 / 2)
    assert run(
        "paired_model_comparison", score_log=model_a_scores + model_b_scores
    ) == round_and_sort_rows(("a", "b", 2, 2, 1.0, 0.625, standard_error))


def test_feature_drift_and_reason_codes_for_deduplicated_requests(run):
    requests = [
        customer("r", age=age, device=device)
        | {"request_id": request_id, "requested_at": parse_utc("2025-01-01")}
        for request_id, age, device in [(1, 40, "Phone"), (2, 42, None), (2, 42, None)]
    ]
    drift = run(
        "feature_drift",
        where="column_name IN ('age', 'device', 'rating')",
        customer_records=make_customers("age", (40,), (40,)),
        scoring_requests=requests,
    )
    # Bin proportions shift from 5/6 and 1/6 to 1/2 each.
    assert drift == round_and_sort_rows(
        ("age", 2, math.log(5) / 3), ("device", 2, math.log(5) / 3), ("rating", 1, 0.0)
    )
    terms = [
        ("age", None, 0.5),
        ("device", "Phone", 3.0),
        ("rating", None, 9.0),
        ("intercept", None, 1.0),
    ]
    weights = [
        dict(zip(("term_id", "input_name", "match_value", "weight"), (term_id, *term)))
        for term_id, term in enumerate(terms)
    ]
    assert run("churn_reason_codes", model_weights=weights) == [
        (1, 1, "device", 1.5),
        (2, 1, "age", 0.5),
    ]


def test_customer_lapses_only_when_purchase_gap_exceeds_90_days(run):
    # Day 90 is 31 March, day 91 is 1 April and day 181 is 30 June.
    purchases = [
        make_purchase(1, "a", 0),
        make_purchase(2, "a", 90),
        make_purchase(3, "b", 0),
        make_purchase(4, "b", 91),
        make_purchase(5, "c", 0),
    ]
    purchases += [make_purchase(6, "c", 181), make_purchase(7, None, 400), purchases[0]]
    assert run(
        "monthly_churn_flow",
        "month_start n_active n_new n_lapsed n_won_back",
        purchase_log=purchases,
    ) == [
        (dt.date(2024, month, 1), *counts)
        for month, counts in enumerate(
            [
                (3, 3, 0, 0),
                (3, 0, 0, 0),
                (3, 0, 0, 0),
                (2, 0, 1, 0),
                (2, 0, 0, 0),
                (2, 0, 1, 1),
            ],
            1,
        )
    ]
    assert run("cohort_retention", "months_since n_buying") == list(
        enumerate([3, 0, 1, 1, 0, 1])
    )
    curve = run("retention_curve", customer_records=[customer("a"), customer("b")])
    assert curve == [
        (1, 91, 2, 1, 0, 0.5),
        (1, 181, 1, 1, 0, 0),
        (None, 91, 1, 1, 0, 0),
    ]


def test_customer_records_and_revenue_handle_tied_returned_and_unmatched_purchases(run):
    purchases = [
        make_purchase(1, "a", 0, purchase_amount=10.0, category="x"),
        make_purchase(
            3, "a", 5, purchase_amount=-4.0, category="x", review_text="é😀 "
        ),
        make_purchase(2, "a", 5, purchase_amount=100.0, category="x"),
        make_purchase(4, "b", 7, purchase_amount=1.0, category="x"),
    ]
    columns = "customer_id purchase_amount review_length days_since_last_purchase total_past_purchases returns"
    customer_records = run(
        "customer_records_from_purchases",
        columns,
        purchase_log=purchases * 2,
        return_log=[make_return(1, 2), make_return(2, 2)],
    )
    assert customer_records == [("a", -4, 3, 2, 2, 1), ("b", 1, None, 0, 0, 0)]
    assert run(
        "revenue_at_risk", customer_records=[customer("a", rating=2, returns=6)]
    ) == [(2024, "x", 3, 1, 7, 3)]


def test_snapshot_features_use_only_events_received_by_snapshot_date(run):
    # Days 30, 59, 90 and 120 are the first four month ends; the last purchase is on day 120.
    purchases = [
        make_purchase(1, "a", 0, purchase_amount=5.0, rating=5),
        make_purchase(2, "a", 20, received=60, purchase_amount=1.0, rating=2),
        make_purchase(3, "b", 30),
        make_purchase(4, "b", 120, received=200),
    ]
    assert run(
        "churn_snapshots_from_purchases",
        purchase_log=purchases,
        return_log=[make_return(1, 2, 31), make_return(2, 1, 59)],
    ) == [
        (date_for_day(30), "a", 30, 1, 0, 5, 5, 1),
        (date_for_day(30), "b", 0, 1, 0, None, None, 0),
        (date_for_day(59), "a", 59, 1, 1, 5, 5, None),
        (date_for_day(59), "b", 29, 1, 0, None, None, None),
        (date_for_day(90), "a", 70, 2, 2, 6, 3.5, None),
        (date_for_day(90), "b", 60, 1, 0, None, None, None),
        (date_for_day(120), "b", 90, 1, 0, None, None, None),
    ]
