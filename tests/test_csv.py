"""Tests for CSV ingestion and export. The malformed lines are synthetic test data."""

import gzip
import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from holdfast.functions.csv_fields import field_text, split_fields
from holdfast.plans.ingestion.jobs import (
    export_customer_csv,
    load_customer_files,
    validate_customer_records,
)
from holdfast.sources.csv_export import export_csv
from holdfast.sources.csv_files import read_csv, read_lines
from holdfast.sources.inputs import read_customers
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import CUSTOMER_COLUMNS
from holdfast.sources.table import read_output
from holdfast.statements import load_statement
from tests.odd_tables import VALID_CSV_LINE
from tests.support import (
    assert_same_rows,
    index_by_key,
    customer,
    append_input_file,
    read_table,
    collect_dicts,
    run_sql,
)

HEADER = ",".join(CUSTOMER_COLUMNS)
SPECIAL_CHARACTERS = ',"\\\n\r\t #a\x00\x85\u2028\ufeff\U0001f600'
EDGE_CASE_STRINGS = [
    "".join(text)
    for length in range(4)
    for text in product(SPECIAL_CHARACTERS, repeat=length)
]


def write_files(directory, lines) -> str:
    """Write each raw line to its named file in line number order and return the directory."""
    directory.mkdir()
    for line in sorted(lines, key=lambda line: line["line_no"]):
        with open(
            directory / line["file_name"], "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["raw_line"] + "\n")
    return str(directory)


def test_edge_case_strings_and_numbers_round_trip(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (text, n, math.ldexp(rng.uniform(-1, 1), rng.randint(-1070, 1023)), text, text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema = "first string, n int, amount double, middle string, last string"
    exported_df = export_csv(
        create_local_df(spark, rows, schema), str(tmp_path), "awkward rows"
    )
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert sorted(map(tuple, exported_df.collect()), key=lambda row: row[1]) == expected


def test_parses_correctly_quoted_fields(spark):
    rng = random.Random(1)
    records = [
        rng.sample([text, *rng.choices(EDGE_CASE_STRINGS[:40], k=2)], rng.randint(1, 3))
        for text in EDGE_CASE_STRINGS * 2
    ]

    def format_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.3 or set(text) & set(',"')
            else text
        )

    lines_df = create_local_df(
        spark,
        [(",".join(map(format_field, record)),) for record in records],
        "line string",
    )
    assert [
        row[0]
        for row in lines_df.select(
            F.transform(split_fields(F.col("line")), field_text)
        ).collect()
    ] == records


def test_splits_very_long_line_without_truncation(spark):
    line = '"' + 'a""' * 300_000 + '"' + ",x" * 300_000
    fields = (
        create_local_df(spark, [(line,)], "line string")
        .select(split_fields(F.col("line")))
        .first()[0]
    )
    assert (len(fields), len(fields[0])) == (300_001, 900_000)


def test_inferred_schema_matches_declared_schema(spark, small_data, tmp_path):
    export_customer_csv(spark, small_data, str(tmp_path))
    inferred_df = read_csv(spark, [f"{tmp_path}/customers_csv"], line_breaks=True)
    assert_same_rows(
        inferred_df, run_sql(small_data, load_statement("export_customer_csv"))
    )


def test_export_is_idempotent_and_overwritten_when_input_changes(spark, tmp_path):
    data_dir = append_input_file(tmp_path, "customer_records", [customer("a")])
    output_dir = tmp_path / "out"
    assert [
        export_customer_csv(spark, data_dir, str(output_dir)).count() for _ in range(2)
    ] == [1, 1]
    assert (
        sum(file.read_text().count("Gadgets") for file in output_dir.rglob("*.csv"))
        == 1
    )
    append_input_file(tmp_path, "customer_records", [customer("b")])
    assert export_customer_csv(spark, data_dir, str(output_dir)).count() == 2
    assert sorted(
        row.customer_id
        for row in load_customer_files(spark, f"{output_dir}/customers_csv").collect()
    ) == ["a", "b"]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_load_customer_files_matches_reference_sql(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    input_dir = write_files(
        tmp_path / "in", read_table(data_dir, "customer_csv_lines").to_pylist()
    )
    output_dir = str(tmp_path / "out")
    validation_sql = f"({load_statement('judged_csv_lines')})"
    rejects_sql = load_statement("csv_rejects")
    load_customer_files(spark, input_dir, output_dir)
    customers_df = load_customer_files(spark, input_dir, output_dir)

    assert_same_rows(
        customers_df,
        run_sql(
            data_dir,
            f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM {validation_sql} WHERE status = 'accepted'",
        ),
    )
    assert_same_rows(
        read_output(spark, output_dir, "rejected_lines").drop("file_name"),
        run_sql(
            data_dir,
            f"SELECT line_no::BIGINT AS line_no, raw_line, reason, column_name FROM ({rejects_sql})",
        ),
    )
    line_counts = collect_dicts(read_output(spark, output_dir, "line_counts"))
    assert (
        sum(file["n_lines"] for file in line_counts)
        == read_table(data_dir, "customer_csv_lines").num_rows
    )
    assert all(
        file["n_lines"] == file["n_skipped"] + file["n_rejected"] + file["n_accepted"]
        for file in line_counts
    )
    schema = index_by_key(read_output(spark, output_dir, "schema"), "position")
    assert schema[5] == {
        "position": 5,
        "column_name": "purchase_amount",
        "data_type": "double",
        "n_rows": customers_df.count(),
        "n_columns": 17,
    }


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, session_settings
):
    lines = [
        HEADER,
        *(f"bad {n}" if n % 7 == 0 else VALID_CSV_LINE for n in range(2, 2_001)),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.csv").write_text("\n".join(lines))
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "10000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert (
        read_lines(spark, str(tmp_path / "in")).select("block_start").distinct().count()
        > 10
    )

    assert load_customer_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).count() == lines.count(VALID_CSV_LINE)
    rejected = collect_dicts(
        read_output(spark, str(tmp_path / "out"), "rejected_lines")
    )
    assert {line["line_no"]: line["raw_line"] for line in rejected} == {
        n: f"bad {n}" for n in range(7, 2_001, 7)
    }


def test_loads_crlf_and_gzip_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "windows.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{VALID_CSV_LINE}\r\n\r\n".encode()
    )
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_CSV_LINE}\n".encode())
    )
    assert [
        row.churned
        for row in load_customer_files(spark, str(tmp_path / "in")).collect()
    ] == [1, 1]


def test_valid_and_invalid_records_reconcile_with_input(spark, odd_data, tmp_path):
    violations_df = validate_customer_records(spark, odd_data, str(tmp_path))
    valid_df, invalid_df, counts_df = (
        read_output(spark, str(tmp_path), name)
        for name in ("clean_records", "faulty_records", "problem_counts")
    )
    assert_same_rows(
        valid_df.union(invalid_df.drop("problems")), read_customers(spark, odd_data)
    )
    assert set(index_by_key(invalid_df, "customer_id")) == {
        row.customer_id for row in violations_df.collect()
    }
    assert sum(row.n_records for row in counts_df.collect()) == violations_df.count()
