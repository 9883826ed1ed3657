"""Audit and merge CSV deliveries: validate headers and reconcile multiple lines for the same customer.

Lines are ordered by file name, then line number. Every per-customer grouping uses partial
aggregation, so skewed customer keys are reduced before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.csv_fields import field_text, split_fields
from holdfast.operators.changes import RECORD_COLUMNS, get_latest_updates
from holdfast.operators.csv_lines import ACCEPTED, classify_lines
from holdfast.sources.schemas import CUSTOMER_COLUMNS, KEY

HEADER_ERROR_COLUMNS = ("missing_columns", "misplaced_columns", "extra_columns")


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Return each file's header errors and its counts of first, resent and conflicting accepted lines.

    A line is ``first`` if it is the customer's earliest, ``resent`` if it duplicates an earlier line's text, and
    ``conflicting`` otherwise. A missing, empty or incorrectly quoted header is treated as having no columns.
    """
    header = F.max(
        F.when((F.col("line_no") == 1) & (F.col("raw_line") != ""), F.col("raw_line"))
    )
    header_names = F.coalesce(
        F.transform(split_fields(F.col("header")), field_text),
        F.array().cast("array<string>"),
    )
    headers = (
        lines.groupBy("file_name")
        .agg(header.alias("header"))
        .select("file_name", header_names.alias("names"))
    )
    header_errors = headers.select("file_name", *_check_header(F.col("names")))

    line_counts = checkpoint(
        _get_accepted_lines(lines)
        .groupBy(KEY, F.unhex(F.sha2("raw_line", 256)).alias("text"), "file_name")
        .agg(F.count("*").alias("n_accepted"))
    )

    def flag_first_occurrences(flag_col: str, *group_cols: str) -> DataFrame:
        first_files = line_counts.groupBy(*group_cols).agg(
            F.min("file_name").alias("file_name")
        )
        return first_files.select("file_name", F.lit(1).alias(flag_col))

    partial_counts = line_counts.select("file_name", "n_accepted")
    for flags in (
        flag_first_occurrences("n_first", KEY),
        flag_first_occurrences("n_texts", "text"),
    ):
        partial_counts = partial_counts.unionByName(flags, allowMissingColumns=True)
    file_counts = partial_counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    return (
        header_errors.join(file_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            (F.size(F.concat(*HEADER_ERROR_COLUMNS)) == 0).alias("header_ok"),
            *HEADER_ERROR_COLUMNS,
            "n_first",
            (F.col("n_accepted") - F.col("n_texts")).alias("n_resent"),
            (F.col("n_texts") - F.col("n_first")).alias("n_conflicting"),
        )
    )


def merge_customer_sources(
    customers: DataFrame, classified_lines: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one record per non-deleted customer, with its ``source``.

    Updates take precedence over CSV lines, and CSV lines over existing records. Among a customer's
    accepted lines, the latest is used. All three sources are merged in a single aggregation.
    """

    def with_priority(
        df: DataFrame,
        source: str,
        sort_keys: tuple[Column, ...],
        is_deleted: Column = F.lit(False),
    ) -> DataFrame:
        record = F.struct(
            *RECORD_COLUMNS,
            F.lit(source).alias("source"),
            is_deleted.alias("is_deleted"),
        )
        rank = F.struct(*(value.alias(f"by_{i}") for i, value in enumerate(sort_keys)))
        return df.select(KEY, record.alias("record"), rank.alias("rank"))

    accepted_lines = classified_lines.where(F.col("status") == ACCEPTED)
    default_position = (F.lit(""), F.lit(0).cast("bigint"))
    candidates = (
        with_priority(customers, "records", (F.lit(0), *default_position))
        .union(
            with_priority(
                accepted_lines, "csv", (F.lit(1), F.col("file_name"), F.col("line_no"))
            )
        )
        .union(
            with_priority(
                get_latest_updates(updates),
                "update",
                (F.lit(2), *default_position),
                F.col("is_deleted"),
            )
        )
    )
    merged = (
        candidates.groupBy(KEY)
        .agg(F.max_by("record", "rank").alias("record"))
        .select(KEY, "record.*")
    )
    return merged.where(~F.col("is_deleted")).select(*CUSTOMER_COLUMNS, "source")


def _get_accepted_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("status") == ACCEPTED)


def _check_header(actual: Column) -> list[Column]:
    expected = F.lit(list(CUSTOMER_COLUMNS))
    missing = F.filter(expected, lambda name: ~F.array_contains(actual, name))
    misplaced = F.filter(
        expected,
        lambda name, i: F.array_contains(actual, name)
        & ~F.get(actual, i).eqNullSafe(name),
    )
    extra = F.filter(
        actual,
        lambda name, i: ~F.array_contains(expected, name)
        | (F.array_position(actual, name) <= i),
    )
    return [
        errors.alias(name)
        for errors, name in zip((missing, misplaced, extra), HEADER_ERROR_COLUMNS)
    ]
