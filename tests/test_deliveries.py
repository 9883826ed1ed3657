"""Tests for CSV scans, file audits and recurring customer consolidation. All test data is synthetic."""

from pathlib import Path

import pytest

from holdfast.plans.ingestion.jobs import (
    audit_customer_files,
    export_customer_csv,
    load_customer_files,
    scan_csv_files,
    table_profile,
)
from holdfast.plans.modelling.inputs import split_summary
from holdfast.plans.reporting.jobs import churn_rate
from holdfast.plans.scoring.consolidation import consolidate_customers
from holdfast.plans.scoring.jobs import score_with_stored_model
from holdfast.sources.local import create_local_df
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.schemas import CUSTOMER_COLUMNS
from holdfast.sources.table import read_output
from tests.support import (
    SimulatedJobKill,
    index_by_key,
    customer,
    append_input_file,
    parse_utc,
    collect_dicts,
    inject_failure_before_commit,
)

HEADER = ",".join(CUSTOMER_COLUMNS)


def line(customer_id: str, **differences) -> str:
    row = customer(customer_id, **differences)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in CUSTOMER_COLUMNS
    )


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text("".join(f"{text}\n" for text in lines))
    return str(directory)


def test_large_csv_scan_uses_multiple_partitions_and_header_names(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "20000"})
    lines = ["quantity,age,note", *(f'{n},{n % 70},"a, ""b"""' for n in range(10_000))]
    df = scan_csv_files(spark, write_files(tmp_path, {"one.csv": lines}))
    assert (
        df.dtypes == [("quantity", "int"), ("age", "int"), ("note", "string")]
        and df.rdd.getNumPartitions() > 4
    )
    assert tuple(df.selectExpr("count(*)", "max(age)", "max(note)").first()) == (
        10_000,
        69,
        'a, "b"',
    )


def test_audit_reports_header_mismatches_and_duplicate_customers(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "150"})
    swapped_header = (
        HEADER.replace("age,", "x,")
        .replace("quantity", "age")
        .replace("x,", "quantity,")
    )
    files = {
        "a.csv": [
            HEADER,
            line("1"),
            line("2"),
            line("1"),
            line("1", age=41),
            "broken",
            "",
        ],
        "b.csv": [swapped_header, line("1", age=41), line("2", age=9), line("3")],
        "c.csv": [HEADER.replace("gender", "Gender") + ",,age"],
        "d.csv": ['"unclosed', line("3")],
    }
    report_df = audit_customer_files(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert {
        Path(name).name: list(row.values())[1:]
        for name, row in index_by_key(report_df, "file_name").items()
    } == {
        "a.csv": [True, [], [], [], 2, 1, 1],
        "b.csv": [False, [], ["age", "quantity"], [], 1, 1, 1],
        "c.csv": [False, ["gender"], [], ["Gender", "", "age"], 0, 0, 0],
        "d.csv": [False, list(CUSTOMER_COLUMNS), [], [], 0, 1, 0],
    }
    assert read_output(spark, f"{tmp_path}/out", "unexpected_headers").count() == 3


def test_consolidation_applies_source_precedence_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_update(
        update_id: int, customer_id: str | None, is_deleted: bool = False, age: int = 70
    ) -> dict:
        timestamps = {
            "changed_at": parse_utc("2025-01-01"),
            "received_at": parse_utc("2025-01-02"),
        }
        return (
            customer(customer_id, age=age)
            | timestamps
            | {"update_id": update_id, "is_deleted": is_deleted}
        )

    data_dir = append_input_file(tmp_path, "customer_records", map(customer, "abcd"))
    output_dir = f"{tmp_path}/out"
    updates = [
        make_update(1, "c", age=1),
        make_update(2, "c"),
        make_update(3, "d", True),
        make_update(4, "f", True),
        *[make_update(5, None)] * 2,
    ]
    append_input_file(tmp_path, "customer_updates", updates)
    append_input_file(
        tmp_path, "model_weights", [{"term_id": 1, "input_name": "age", "weight": 0.01}]
    )
    files = {
        "1.csv": [
            HEADER,
            *[line("e", age=5)] * 12,
            line("b", age=1),
            line("c", age=2),
            line("f"),
        ],
        "2.csv": [HEADER, *[line("b", age=3)] * 9, line("b", age=None), "broken"],
    }
    write_files(tmp_path / "deliveries", files)
    inject_failure_before_commit(monkeypatch, "scores")
    with pytest.raises(SimulatedJobKill):
        consolidate_customers(spark, data_dir, output_dir)
    merged = index_by_key(
        consolidate_customers(spark, data_dir, output_dir), "customer_id"
    )
    expected = {
        "a": (40, "records"),
        "b": (None, "csv"),
        "c": (70, "update"),
        "e": (5, "csv"),
    }
    assert {key: (row["age"], row["source"]) for key, row in merged.items()} == expected
    append_input_file(
        tmp_path,
        "scoring_requests",
        [customer("a") | {"request_id": 1, "requested_at": parse_utc("2025-01-01")}],
    )
    assert (
        merged["a"]["probability"]
        == score_with_stored_model(spark, data_dir).first().probability
    )
    assert [
        read_output(spark, output_dir, name).count()
        for name in ("rejected_lines", "unidentified_updates")
    ] == [1, 1]
    assert churn_rate(spark, output_dir).first().total == 4


def test_loaded_table_is_readable_by_downstream_jobs(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    load_customer_files(
        spark,
        write_files(tmp_path / "in", {"a.csv": [HEADER, *map(line, "abcde")]}),
        output_dir,
    )
    assert not list(
        tmp_path.glob("out/customers/data/*")
    ), "the good lines were written a second time"
    assert (
        sum(row["n_rows"] for row in collect_dicts(split_summary(spark, output_dir)))
        == 5
    )
    assert table_profile(spark, output_dir).count() == len(CUSTOMER_COLUMNS)
    assert export_customer_csv(spark, output_dir).count() == 5


def test_repeated_csv_export_leaves_no_duplicate_rows(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    for customer_id in "ab":
        export_customer_csv(
            spark,
            append_input_file(tmp_path, "customer_records", [customer(customer_id)]),
            output_dir,
        )
    export_dir = f"{output_dir}/customers_csv"
    assert sorted(
        row.customer_id for row in spark.read.csv(export_dir, header=True).collect()
    ) == ["a", "b"]


def test_registry_promotes_weights_only_when_changed(spark, tmp_path):
    def make_weights_df(intercept: float):
        return create_local_df(
            spark,
            [("intercept", None, intercept)],
            "input_name string, match_value string, weight double",
        )

    registry = ModelRegistry(spark, str(tmp_path))
    live_intercepts = []
    registry.adopt(make_weights_df(1.0))
    registry.add(make_weights_df(2.0), live=True)
    for input_intercept in (1.0, 3.0):
        registry.adopt(make_weights_df(input_intercept))
        live_intercepts.append(registry.live_weights().first().weight)
    assert live_intercepts == [2.0, 3.0]
