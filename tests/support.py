"""Test helpers for building small tables and comparing Spark results against DuckDB."""

import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import classifiers
from holdfast.sources.schemas import TABLE_SCHEMAS
from holdfast.sources.table import Table
from holdfast.statements import load_statement

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# Defaults for hand-built rows: a synthetic customer with no churn risk indicators.
DEFAULT_ATTRIBUTES = {
    "age": 40,
    "gender": "F",
    "category": "Gadgets",
    "purchase_amount": 50.0,
    "quantity": 2,
    "rating": 4,
    "review_length": 100,
    "days_since_last_purchase": 30,
    "total_past_purchases": 10,
    "returns": 1,
    "discount_used": 0,
    "payment_method": "Wallet",
    "device": "Phone",
    "is_member": 1,
    "purchase_date": dt.date(2023, 6, 15),
    "churned": 0,
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def customer(customer_id: str | None, **differences) -> dict:
    return {"customer_id": customer_id, **DEFAULT_ATTRIBUTES, **differences}


def parse_utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append rows to an input table as one Parquet file and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(data_dir, load_statement(statement_name))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Return a dict of rows indexed by the key columns, asserting that the key is unique."""
    rows = collect_dicts(table) if isinstance(table, DataFrame) else table.to_pylist()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert [_normalize_type_name(field.type) for field in left.schema] == [
        _normalize_type_name(field.type) for field in right.schema
    ]
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def pairwise_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    rows = list(scores_and_labels)
    pair_scores = [
        (a > b) + (a == b) / 2
        for a, label_a in rows
        if label_a == 1
        for b, label_b in rows
        if label_b == 0
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


def ranked_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC-AUC from ranks, for inputs too large for ``pairwise_auc``."""
    pdf = pd.DataFrame(scores_and_labels, columns=["score", "label"])
    n_churned = pdf.label.sum()
    return (pdf.score.rank()[pdf.label == 1].mean() - (n_churned + 1) / 2) / (
        len(pdf) - n_churned
    )


def make_small_candidate_models() -> dict:
    """Return lightweight models for testing the pipeline around model fitting."""
    return {
        classifiers.REGRESSION: classifiers.logistic_regression(),
        classifiers.FOREST: classifiers.random_forest(trees=8, depth=4),
        classifiers.BOOSTING: classifiers.boosted_trees(rounds=3, depth=3),
    }


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_before_commit(monkeypatch, table_name: str, after: int = 0) -> None:
    """Let ``after`` writes to the named table succeed, then fail the next between writing its data and committing."""
    original_commit = Table._commit
    call_counter = itertools.count()

    def failing_commit(table: Table, version) -> None:
        if table.path.endswith(f"/{table_name}") and next(call_counter) == after:
            raise SimulatedJobKill(table_name)
        original_commit(table, version)

    monkeypatch.setattr(Table, "_commit", failing_commit)


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact = [
            (value is None, value)
            for value, inexact in zip(row, is_inexact)
            if not inexact
        ]
        rounded = [
            (value is None, value and round(value, 7))
            for value, double in zip(row, is_double)
            if double
        ]
        return exact, rounded

    is_double = [pa.types.is_floating(field.type) for field in table.schema]
    is_inexact = [
        double or pa.types.is_list(field.type)
        for double, field in zip(is_double, table.schema)
    ]
    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
