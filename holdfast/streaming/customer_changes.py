"""Streaming jobs that maintain tables from the customer change data capture (CDC) feed.

The streaming state holds the latest update for each changed customer, including deletes. Each micro-batch
therefore emits the current state of the affected customers, even if its input is late or duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.execution import stored
from holdfast.functions.columns import flag
from holdfast.functions.features import feature_columns
from holdfast.operators.changes import get_latest_updates, diff_snapshots
from holdfast.operators.preparation import with_features
from holdfast.sources.files import resolve_output_folder
from holdfast.sources.inputs import read_customers, read_input, stream_input
from holdfast.sources.schemas import CUSTOMER_COLUMNS, KEY, LABEL
from holdfast.sources.table import Table
from holdfast.streaming.runner import (
    StreamFlow,
    build_append_flow,
    deduplicate_stream,
    run,
    build_upsert_flow,
)

CHANGE_FEED_TABLE = "customer_updates"
SEGMENT_MEANS = {
    "churn_rate": LABEL,
    "avg_rating": "rating",
    "avg_purchase": "purchase_amount",
}
SEGMENT_COLUMNS = ("category", *SEGMENT_MEANS.values())
# Sums use exact types so that retracting a record leaves no rounding error. No decimal type covers
# the full double range, so amounts are summed separately per magnitude band, scaled to that band.
BAND_BITS = 20
MIN_BAND = -53
EXACT_AMOUNT_TYPE = "decimal(38, 18)"


def upsert_customer_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the change feed into the ``customers`` table, tracking each record's last update ID.

    Each batch writes only its own changes. Updates with a null customer ID go to ``unidentified_updates``.
    """
    folder = resolve_output_folder(spark, output_dir)
    initial = read_customers(spark, data_dir).withColumn(
        "last_update_id", F.lit(None).cast("bigint")
    )
    customers_table = _get_or_init_table(f"{folder}/customers", initial)
    updates_df = stream_input(spark, data_dir, CHANGE_FEED_TABLE)
    latest_df = get_latest_updates(updates_df).withColumnRenamed(
        "update_id", "last_update_id"
    )
    null_key_df = deduplicate_stream(updates_df.where(F.col(KEY).isNull()), "update_id")
    flows = {
        "customers": build_upsert_flow(
            latest_df, customers_table, [KEY], F.col("is_deleted")
        ),
        "unidentified": build_append_flow(
            null_key_df, Table(spark, f"{folder}/unidentified_updates")
        ),
    }
    run(flows, folder, every)
    return customers_table.read()


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh the ``features`` table, writing only customers whose record changed.

    Returns the diff against the original customer table, with the change type and
    new features for each changed customer.
    """
    folder = resolve_output_folder(spark, output_dir)
    features_table = _get_or_init_table(
        f"{folder}/features", with_features(read_customers(spark, data_dir))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with stored(batch_df, spark) as latest_df:
            changes_df = diff_snapshots(
                features_table.read(keys=latest_df),
                _drop_deleted(latest_df).select(*CUSTOMER_COLUMNS),
            )
            features_table.merge(
                with_features(changes_df), F.col("change_kind") == "delete"
            )

    run(
        {
            "features": StreamFlow(
                get_latest_updates(stream_input(spark, data_dir, CHANGE_FEED_TABLE)),
                process_batch,
            )
        },
        folder,
        every,
    )
    updated_keys_df = (
        read_input(spark, data_dir, CHANGE_FEED_TABLE).select(KEY).distinct()
    )
    original_df = read_customers(spark, data_dir).join(
        updated_keys_df, KEY, "left_semi"
    )
    diff_df = diff_snapshots(original_df, features_table.read(keys=updated_keys_df))
    return diff_df.select(KEY, "change_kind", *feature_columns())


def stream_segment_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain the churn-by-category report in the ``category_report`` table.

    Each batch retracts its customers' previous records from the stored sums and adds their new
    ones. ``counted_records`` tracks each customer's current contribution.
    """
    folder = resolve_output_folder(spark, output_dir)
    records_table = _get_or_init_table(
        f"{folder}/counted_records",
        read_customers(spark, data_dir).select(KEY, *SEGMENT_COLUMNS),
    )
    report_table = Table(spark, f"{folder}/category_report")
    if not report_table.exists():
        report_table.replace(
            _aggregate_category_report(_compute_contributions(records_table.read(), 1))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored(batch_df, spark) as latest_df:
            # Write the report first: the previous records must stay readable until it is committed.
            if not report_table.has_label(str(batch_id)):
                deltas_df = _compute_contributions(
                    records_table.read(keys=latest_df), -1
                ).union(_compute_contributions(_drop_deleted(latest_df), 1))
                sums_df = report_table.read().select("category", F.inline("bands"))
                report_table.replace(
                    _aggregate_category_report(deltas_df.unionByName(sums_df)),
                    label=str(batch_id),
                )
            records_table.merge(latest_df, F.col("is_deleted"))

    latest_df = get_latest_updates(
        stream_input(spark, data_dir, CHANGE_FEED_TABLE), SEGMENT_COLUMNS
    )
    run({"report": StreamFlow(latest_df, process_batch)}, folder, every)
    return report_table.read().select("category", "total", "n_churned", *SEGMENT_MEANS)


def _get_or_init_table(path: str, initial: DataFrame) -> Table:
    """Return a table keyed by customer ID, initializing it from ``initial`` on the first run."""
    table = Table(initial.sparkSession, path)
    if not table.exists():
        table.replace(initial, [KEY])
    return table


def _drop_deleted(updates_df: DataFrame) -> DataFrame:
    return updates_df.where(~F.col("is_deleted"))


def _compute_contributions(records_df: DataFrame, sign: int) -> DataFrame:
    """Compute each record's contribution to the sums for its category and band. A negative ``sign`` retracts it."""
    band = F.floor(F.log2(F.abs("purchase_amount")) / BAND_BITS)
    banded_df = records_df.withColumn("band", F.greatest(band, F.lit(MIN_BAND)))
    contributions: dict[str, Column] = {
        "total": F.lit(sign),
        "n_churned": flag(F.col(LABEL) == 1) * sign,
    }
    for metric, source in SEGMENT_MEANS.items():
        signed_value = F.coalesce(
            F.col(source) * F.lit(sign).cast("bigint") / _band_scale(source), F.lit(0)
        )
        contributions[f"sum_{metric}"] = signed_value.cast(
            EXACT_AMOUNT_TYPE if source == "purchase_amount" else "bigint"
        )
        contributions[f"count_{metric}"] = flag(F.col(source).isNotNull()) * sign
    return banded_df.select(
        "category", "band", *(expr.alias(name) for name, expr in contributions.items())
    )


def _band_scale(source: str) -> Column:
    return (
        F.pow(2.0, F.col("band") * BAND_BITS)
        if source == "purchase_amount"
        else F.lit(1.0)
    )


def _aggregate_category_report(contributions_df: DataFrame) -> DataFrame:
    """Aggregate contributions to one row per category, storing the per-band sums in ``bands``.

    Each band's sum is rescaled only after it is divided by the category's count.
    """
    band_cols = contributions_df.columns[1:]
    bands_df = (
        contributions_df.groupBy("category", "band")
        .agg(*(F.sum(name).alias(name) for name in band_cols[1:]))
        .where("total > 0")
    )

    def compute_partial_mean(metric: str, source: str) -> Column:
        count = F.sum(f"count_{metric}").over(Window.partitionBy("category"))
        return F.try_divide(F.col(f"sum_{metric}").cast("double"), count) * _band_scale(
            source
        )

    partial_means_df = bands_df.withColumns(
        {
            metric: compute_partial_mean(metric, source)
            for metric, source in SEGMENT_MEANS.items()
        }
    )
    agg_exprs = (
        F.sum(name).alias(name) for name in ("total", "n_churned", *SEGMENT_MEANS)
    )
    return partial_means_df.groupBy("category").agg(
        *agg_exprs, F.collect_list(F.struct(*band_cols)).alias("bands")
    )
