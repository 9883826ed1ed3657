"""Streaming ingestion of customer CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.execution import run_in_parallel
from holdfast.operators.csv_lines import (
    OUTPUT_TABLE_BUILDERS,
    classify_lines,
    judged_file_lines,
)
from holdfast.sources.csv_files import stream_lines
from holdfast.sources.files import resolve_output_folder
from holdfast.sources.local import create_local_df
from holdfast.sources.table import Table
from holdfast.streaming.runner import StreamFlow, run


def ingest_customer_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Ingest each file that lands in ``input_dir`` exactly once and return the per-file ``line_counts``.

    Valid rows are appended to ``customers`` and malformed lines to ``rejected_lines``. Files must
    arrive atomically, for example by being moved into the directory.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = {name: Table(spark, f"{folder}/{name}") for name in OUTPUT_TABLE_BUILDERS}
    empty_df = classify_lines(
        create_local_df(spark, [], "file_name string, line_no bigint, raw_line string")
    )
    for name, builder in OUTPUT_TABLE_BUILDERS.items():
        tables[name].create(builder(empty_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with judged_file_lines(batch_df) as classified_df:
            run_in_parallel(
                spark,
                lambda name: tables[name].append(
                    OUTPUT_TABLE_BUILDERS[name](classified_df), str(batch_id)
                ),
                tables,
            )

    run(
        {"files": StreamFlow(stream_lines(spark, input_dir, line_end), process_batch)},
        folder,
        every,
    )
    return tables["line_counts"].read()
