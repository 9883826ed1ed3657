"""Jobs that load, export, generate and validate customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators import csv_lines, deliveries, profiling, reports, validation
from holdfast.sources.csv_export import CsvExport, export_csv
from holdfast.sources.csv_files import read_csv, read_lines
from holdfast.sources.files import fingerprint, resolve_output_folder
from holdfast.sources.inputs import (
    input_path,
    find_published_customers,
    read_customers,
    read_input,
)
from holdfast.sources.schemas import KEY
from holdfast.sources.synthetic import generate_synthetic_customers
from holdfast.sources.table import Table, publish, publish_all, write_partitioned

CSV_EXPORT_FOLDER = "customers_csv"


def load_customer_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_end: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Load a directory of customer CSV files, each with a header, into the typed table ``customers``.

    Malformed lines are written to ``rejected_lines`` with their raw text and rejection reason. ``line_counts``
    accounts for every line of every file, and ``schema`` reports the table's size and columns.
    """
    folder = resolve_output_folder(spark, output_dir)
    is_valid = F.col("reason").isNull()
    parsed = csv_lines.parse_file_lines(
        read_lines(spark, input_dir, line_end)
    ).withColumn("is_good", is_valid)
    staging_path = write_partitioned(parsed, "is_good", folder)
    classified = csv_lines.classify_stored_lines(
        spark.read.schema(parsed.schema).parquet(staging_path)
    )
    tables = {
        name: build_table(classified)
        for name, build_table in csv_lines.OUTPUT_TABLE_BUILDERS.items()
    }
    accepted = tables.pop("customers")
    customers_table = Table(spark, f"{folder}/customers")
    publish_all(tables, folder, label)
    # Reuse the partition of valid lines without rewriting it, unless a file's header line parsed as a valid record.
    if classified.where(
        F.col("is_good") & (F.col("status") != csv_lines.ACCEPTED)
    ).count():
        customers = customers_table.replace(accepted, label=label)
    else:
        customers = customers_table.adopt(
            f"{staging_path}/is_good=true", accepted.schema, label
        )
    publish(profiling.describe_schema(customers), folder, "schema", label)
    return customers


def scan_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read well-formed CSV files that share a header, inferring the schema. A mismatched header is an error.

    Large files are split across tasks. Multiline fields are only supported in exports written by this library.
    """
    return read_csv(
        spark, [input_dir], line_breaks=CsvExport(spark, input_dir).exists()
    )


def audit_customer_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Audit each CSV file for issues a positional load misses: wrong headers, resent lines and conflicting records.

    Files with an unexpected header are listed in the ``unexpected_headers`` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    with csv_lines.numbered_file_lines(read_lines(spark, input_dir, line_end)) as lines:
        report = publish(deliveries.audit_deliveries(lines), folder, "delivery_audit")
    publish(report.where(~F.col("header_ok")), folder, "unexpected_headers")
    return report


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived CSV line that cannot be loaded, with its location and rejection reason."""
    return csv_lines.rejected_lines(
        csv_lines.classify_lines(read_input(spark, data_dir, "customer_csv_lines")),
        "line_id",
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each archived CSV file to detect schema drift."""
    return csv_lines.infer_schemas(read_input(spark, data_dir, "customer_csv_lines"))


def export_customer_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export the customer table as CSV files in the ``customers_csv`` directory, and read them back.

    The directory contains only the current rows, so any CSV reader can consume it. The previous export is
    archived in ``customers_csv_history``.
    """
    published_table = find_published_customers(spark, data_dir)
    source_fingerprint = fingerprint(
        spark,
        (
            published_table.path
            if published_table
            else input_path(data_dir, "customer_records")
        ),
    )
    export_path = f"{resolve_output_folder(spark, output_dir)}/{CSV_EXPORT_FOLDER}"
    return export_csv(
        read_customers(spark, data_dir), export_path, source_fingerprint, compression
    )


def restore_customer_csv(
    spark: SparkSession, output_dir: str, export_no: int
) -> DataFrame:
    """Roll back ``customers_csv`` to export number ``export_no``, and return the restored data."""
    export = CsvExport(spark, f"{output_dir}/{CSV_EXPORT_FOLDER}")
    export.restore(export_no)
    return export.read()


def generate_customers(
    spark: SparkSession,
    n_rows: int,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    compression: str | None = None,
) -> DataFrame:
    """Export synthetic customers as CSV files in ``customers_csv``, and report their row count and churn rate.

    Any existing export is replaced. The report is published as ``summary`` and includes the export path.
    """
    folder = resolve_output_folder(spark, output_dir)
    customers = generate_synthetic_customers(spark, n_rows, seed)
    export_path = f"{folder}/{CSV_EXPORT_FOLDER}"
    export_csv(
        customers, export_path, f"{n_rows} synthetic rows, seed {seed}", compression
    )
    return publish(
        reports.compute_overall_churn(customers).withColumn(
            "csv_folder", F.lit(export_path)
        ),
        folder,
        "summary",
    )


def generate_customer_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a synthetic customer table with the same row count, for use where real data is not allowed."""
    folder = resolve_output_folder(spark, output_dir)
    generate_customers(spark, read_customers(spark, data_dir).count(), folder)
    return CsvExport(spark, f"{folder}/{CSV_EXPORT_FOLDER}").read()


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer table: its size, and each column's stored type, null count and distinct count."""
    if find_published_customers(spark, data_dir):
        return profiling.profile_columns(read_customers(spark, data_dir))
    return profiling.profile_columns(
        spark.read.parquet(input_path(data_dir, "customer_records"))
    )


def validate_customer_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per missing or out-of-range value in the customer table.

    Records are split into ``clean_records`` and ``faulty_records``, the latter with their validation
    problems. ``problem_counts`` aggregates those by column and problem type.
    """
    folder = resolve_output_folder(spark, output_dir)
    customers = read_customers(spark, data_dir)
    tables = {
        "clean_records": customers.where(validation.is_clean()),
        "faulty_records": validation.with_validation_problems(
            customers.where(~validation.is_clean())
        ),
    }
    problems = publish_all(tables, folder)["faulty_records"].select(
        KEY, F.inline("problems")
    )
    publish(
        problems.groupBy("column_name", "problem").agg(F.count("*").alias("n_records")),
        folder,
        "problem_counts",
    )
    return problems
