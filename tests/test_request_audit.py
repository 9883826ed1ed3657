import math
from collections import Counter

import pytest

from holdfast.operators.linear_model import LinearModel
from holdfast.operators.request_audit import audit_requests
from holdfast.plans.scoring.jobs import audit_scoring_requests
from holdfast.sources.inputs import read_input
from holdfast.sources.schemas import ATTRIBUTES
from holdfast.sources.table import read_output
from tests.odd_tables import GUEST_CUSTOMER_ID
from tests.support import (
    assert_same_rows,
    index_by_key,
    customer,
    append_input_file,
    parse_utc,
    run_statement,
)


def timestamp_for_day(day: int):
    return parse_utc(f"2025-01-{day:02d}")


def update(
    update_id: int, changed: int, received: int, is_deleted: bool = False, **overrides
) -> dict:
    timestamps = {
        "changed_at": timestamp_for_day(changed),
        "received_at": timestamp_for_day(received),
    }
    return {
        **customer("a", **overrides),
        "update_id": update_id,
        "is_deleted": is_deleted,
        **timestamps,
    }


def test_audit_uses_latest_update_effective_and_received_as_of_request_time(
    spark, tmp_path
):
    updates = [
        update(7, changed=2, received=4, rating=None),
        update(9, changed=1, received=5, age=99),
        update(3, changed=8, received=6, is_deleted=True),
        update(4, changed=8, received=9, device="phone", age=41),
    ]
    requests = [
        {**customer("a"), "request_id": n, "requested_at": timestamp_for_day(n)}
        for n in (3, 4, 5, 7, 8, 9, 9)
    ]
    requests += [
        {**customer(key), "request_id": 20 + n, "requested_at": timestamp_for_day(9)}
        for n, key in enumerate((None, "A"))
    ]
    append_input_file(tmp_path, "customer_records", [customer("a")])
    append_input_file(
        tmp_path,
        "customer_updates",
        [*updates, updates[0] | {"update_id": 8, "customer_id": None}],
    )
    append_input_file(tmp_path, "scoring_requests", requests)
    append_input_file(
        tmp_path,
        "model_weights",
        [{"term_id": 1, "input_name": "rating", "weight": 0.25}],
    )

    audit = index_by_key(
        audit_scoring_requests(spark, str(tmp_path), f"{tmp_path}/out"), "request_id"
    )
    assert {
        key: (row["status"], row["update_id"], row["differing"])
        for key, row in audit.items()
    } == {
        3: ("found", None, []),
        **dict.fromkeys((4, 5, 7), ("found", 7, ["rating"])),
        8: ("deleted", 3, None),
        9: ("found", 4, ["age", "device"]),
        **dict.fromkeys((20, 21), ("unknown", None, None)),
    }
    probability_with_rating = 1 / (1 + math.exp(-1))
    assert [audit[n]["record_probability"] for n in (3, 4, 8)] == pytest.approx(
        [probability_with_rating, 0.5, None]
    )
    report = index_by_key(
        read_output(spark, f"{tmp_path}/out", "attribute_disagreements"), "attribute"
    )
    assert report.keys() == ATTRIBUTES.keys()
    assert Counter(
        {name: row["n_differing"] for name, row in report.items()}
    ) == Counter(rating=3, age=1, device=1)
    assert (
        report["rating"]["n_found"],
        report["rating"]["mean_score_shift"],
    ) == pytest.approx((5, probability_with_rating - 0.5))


def test_skewed_key_handling_preserves_results(spark, odd_data):
    table_names = (
        "scoring_requests",
        "customer_records",
        "customer_updates",
        "model_weights",
    )
    requests_df, customers_df, updates_df, weights_df = (
        read_input(spark, odd_data, name) for name in table_names
    )
    audit_df = audit_requests(
        requests_df,
        customers_df,
        updates_df,
        LinearModel(weights_df),
        busy=[GUEST_CUSTOMER_ID, None, "CUST_0000002"],
    )
    assert_same_rows(audit_df, run_statement(odd_data, "audit_scoring_requests"))


def test_audit_without_skewed_keys_uses_one_shuffle_and_no_join(
    spark, odd_data, capsys
):
    table_names = (
        "scoring_requests",
        "customer_records",
        "customer_updates",
        "model_weights",
    )
    requests_df, customers_df, updates_df, weights_df = (
        read_input(spark, odd_data, name) for name in table_names
    )
    audit_requests(
        requests_df, customers_df, updates_df, LinearModel(weights_df), busy=[]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
