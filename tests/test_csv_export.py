"""Tests for in-place replacement of CSV exports, as seen by an external reader that does not use this library."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.cli import main
from holdfast.plans.ingestion.jobs import generate_customers
from holdfast.sources import files
from holdfast.sources.csv_export import MANIFEST_FILE, CsvExport, export_csv
from tests.support import SimulatedJobKill


@pytest.fixture
def export(spark, tmp_path) -> CsvExport:
    return CsvExport(spark, f"{tmp_path}/numbers/")


def read_first_column(directory: str | Path) -> list[str]:
    """Read CSV files recursively and return their sorted first-column values, excluding headers."""
    lines_per_file = (
        file.read_text().splitlines()[1:] for file in Path(directory).rglob("*.csv")
    )
    return sorted(row[0] for lines in lines_per_file for row in csv.reader(lines))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_keeps_only_latest_version_at_path_and_archives_the_rest(spark, export):
    assert not export.exists() and export.numbers() == []
    for df in (spark.range(5), spark.range(0), spark.range(7, 9)):
        export.replace(df, rows_per_file=1)
        assert read_first_column(export.path) == [str(i) for i in ids(df)]
    assert export.numbers() == [1, 2, 3]
    assert [ids(export.read(version)) for version in (1, 2, 3, None)] == [
        [0, 1, 2, 3, 4],
        [],
        [7, 8],
        [7, 8],
    ]
    with pytest.raises(FileNotFoundError):
        export.read(4)


def test_replace_can_read_from_current_export_and_change_schema(spark, export):
    export.replace(spark.range(3))
    export.replace(export.read().where("id > 0").withColumn("half", F.col("id") / 2))
    assert sorted(map(tuple, export.read().collect())) == [
        (1, 0.5),
        (2, 1.0),
    ] and export.read(1).columns == ["id"]


def test_failed_write_preserves_current_export(spark, export):
    export.replace(spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        export.replace(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("broken row")).otherwise(0)
            )
        )
    assert read_first_column(export.path) == ["0", "1"] and export.numbers() == [1]


@pytest.mark.parametrize(
    ("failure", "left"),
    [(SimulatedJobKill, ["0", "1"]), (SystemExit, [])],
    ids=["error", "killed"],
)
def test_failure_between_renames_does_not_mix_versions_and_retry_succeeds(
    spark, export, monkeypatch, failure, left
):
    def fail_on_draft_rename(
        spark, location: str, new_location: str, original_rename=files.rename
    ) -> None:
        if Path(location).name.startswith("draft"):
            raise failure()
        original_rename(spark, location, new_location)

    export_csv(spark.range(2), export.path, "first")
    with monkeypatch.context() as patch, pytest.raises(failure):
        patch.setattr(files, "rename", fail_on_draft_rename)
        export_csv(spark.range(5, 7), export.path, "second")
    assert read_first_column(export.path) == left
    export_csv(spark.range(5, 7), export.path, "second")
    assert (
        read_first_column(export.path) == ["5", "6"]
        and export.numbers() == [1, 2]
        and ids(export.read(1)) == [0, 1]
    )


def test_unchanged_source_is_rewritten_only_if_a_file_is_missing(spark, export):
    for _ in range(2):
        export_csv(spark.range(8), export.path, "same")
    assert export.numbers() == [1]
    next(Path(export.path).glob("*.csv")).unlink()
    assert ids(export_csv(spark.range(8), export.path, "same")) == list(range(8))


def test_rejects_directory_with_unmanaged_files_and_accepts_empty_directory(
    spark, tmp_path
):
    (tmp_path / "empty").mkdir()
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken/own.csv").write_text("id\n42\n")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), f"{tmp_path}/taken", "source")
    assert [file.name for file in (tmp_path / "taken").iterdir()] == ["own.csv"]
    for n_rows in (3, 1):
        export_csv(spark.range(n_rows), f"{tmp_path}/empty", f"{n_rows} rows")
    assert read_first_column(tmp_path / "empty") == ["0"]


def test_interrupted_first_export_to_empty_directory_can_be_retried(
    spark, export, monkeypatch
):
    def fail_on_manifest_write(
        spark, file: str, text: str, original_create=files.create_text
    ) -> None:
        if file.endswith(MANIFEST_FILE):
            raise SimulatedJobKill()
        original_create(spark, file, text)

    Path(export.path).mkdir()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(files, "create_text", fail_on_manifest_write)
        export.replace(spark.range(3))
    export.replace(spark.range(3))
    assert read_first_column(export.path) == read_first_column(export.history) == [
        "0",
        "1",
        "2",
    ] and export.numbers() == [1]


def test_timestamps_round_trip_with_microsecond_precision(spark, export):
    df = spark.sql(
        "SELECT timestamp_micros(1712410200123456) AS a, TIMESTAMP_NTZ'2024-04-07 02:30:00.000007' AS b"
    )
    export.replace(df)
    assert export.read().collect() == df.collect()


@pytest.mark.parametrize("kind", ["string", "int"])
def test_single_column_null_row_is_preserved(spark, export, kind):
    df = spark.range(3).select(F.nullif("id", F.lit(1)).cast(kind).alias("id"))
    export.replace(df)
    assert read_first_column(export.path) == ["", "0", "2"]
    assert export.read().orderBy("id").collect() == df.orderBy("id").collect()


def test_compressed_export_replaces_uncompressed_export_of_same_rows(spark, tmp_path):
    generate_customers(spark, 50, str(tmp_path))
    main(
        [
            "generate_customers",
            "--n-rows",
            "50",
            "--output-dir",
            str(tmp_path),
            "--compression",
            "gzip",
        ],
        spark,
    )
    export = CsvExport(spark, f"{tmp_path}/customers_csv")
    decompressed = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in Path(export.path).glob("part-*")
    ]
    assert sum(len(lines) - 1 for lines in decompressed) == 50
    assert sorted(export.read().collect()) == sorted(export.read(1).collect())


def test_generate_customers_overwrites_export_and_earlier_version_can_be_restored(
    spark, tmp_path
):
    def make_customer_ids(n_rows: int) -> list[str]:
        return [f"CUST_{number:07d}" for number in range(1, n_rows + 1)]

    for n_rows in (700, 300):
        generate_customers(spark, n_rows, str(tmp_path))
    assert read_first_column(tmp_path / "customers_csv") == make_customer_ids(300)
    main(
        ["restore_customer_csv", "--output-dir", str(tmp_path), "--export-no", "1"],
        spark,
    )
    assert read_first_column(tmp_path / "customers_csv") == make_customer_ids(700)
    generate_customers(spark, 10, str(tmp_path))
    assert CsvExport(spark, f"{tmp_path}/customers_csv").numbers() == [1, 2, 3]
    assert len(read_first_column(tmp_path / "customers_csv_history")) == 1000
