"""Recurring job that updates and scores the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import csv_lines, deliveries
from holdfast.plans.reporting.jobs import publish_exploration
from holdfast.plans.scoring.jobs import load_stored_model
from holdfast.sources.csv_files import read_lines
from holdfast.sources.files import resolve_output_folder
from holdfast.sources.inputs import read_customers, read_input
from holdfast.sources.schemas import KEY
from holdfast.sources.table import publish, publish_all


def consolidate_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    line_end: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Merge the stored records, CSV deliveries and the change feed into ``customers``, then report and score.

    The CSV files are read from ``input_dir``, by default ``<data_dir>/deliveries``. Lines that cannot be
    loaded go to ``rejected_lines``, and updates with a null customer key to ``unidentified_updates``. The
    output folder can be used as the ``data_dir`` of any reporting or training job.

    The job is idempotent: every table is recomputed from all inputs and published atomically, so
    out-of-order deliveries, duplicate deliveries and interrupted runs do not change the result.
    """
    folder = resolve_output_folder(spark, output_dir)
    updates = read_input(spark, data_dir, "customer_updates")
    with csv_lines.numbered_file_lines(
        read_lines(spark, input_dir or f"{data_dir}/deliveries", line_end)
    ) as lines:
        classified_df = csv_lines.classify_lines(lines)
        tables = {
            "rejected_lines": csv_lines.rejected_lines(classified_df),
            "unidentified_updates": updates.where(F.col(KEY).isNull()).distinct(),
            "customers": deliveries.merge_customer_sources(
                read_customers(spark, data_dir), classified_df, updates
            ),
        }
        customers = publish_all(tables, folder)["customers"]
    publish_exploration(customers, folder)
    scored_df = load_stored_model(spark, data_dir, registry_dir).score(customers)
    return publish(
        scored_df.select(*customers.columns, "probability"), folder, "scores"
    )
