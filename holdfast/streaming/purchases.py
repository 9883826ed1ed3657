"""Streaming jobs that maintain tables from the purchase and return logs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import stored
from holdfast.functions import features
from holdfast.functions.columns import floor_div, all_not_null
from holdfast.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from holdfast.operators.purchases import (
    LAPSE_DAYS,
    find_inactivity_gaps,
    collect_purchase_dates,
)
from holdfast.operators.skew import find_hot_keys, skewed_lookup_join
from holdfast.sources.files import list_names, resolve_output_folder
from holdfast.sources.inputs import stream_input
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import KEY
from holdfast.sources.table import Table
from holdfast.streaming.runner import (
    StreamFlow,
    build_append_flow,
    deduplicate_stream,
    run,
    build_upsert_flow,
)

LATE_AFTER_HOURS = 168
RETURN_WINDOW_HOURS = 720
EPOCH = dt.date(1970, 1, 1)

ALERT_SCHEMA = f"{KEY} string, last_purchase_date date, inactive_from date, next_purchase_date date"
MATCH_SCHEMA = f"return_id bigint, purchase_id bigint, matched boolean, {KEY} string, category string, days_to_return int"


def stream_daily_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate purchases, revenue, high spends and low ratings by day and category into ``daily_totals``.

    Purchases received more than a week after they were made count only towards ``n_late``. Late and
    undated purchases are appended to ``set_aside_purchases``. Lateness comes from each row's
    timestamps rather than a watermark, so a replay produces the same totals.
    """
    folder = resolve_output_folder(spark, output_dir)
    purchases = stream_input(spark, data_dir, "purchase_log")
    is_late = (
        micros_between("purchased_at", "received_at")
        > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    dated_purchases = purchases.where(F.col("purchased_at").isNotNull()).select(
        "purchase_id",
        utc_date("purchased_at").alias("purchase_date"),
        "category",
        is_late.alias("is_late"),
        *(
            F.when(~is_late, F.col(name)).alias(name)
            for name in ("purchase_amount", "rating")
        ),
    )
    daily_totals = (
        deduplicate_stream(dated_purchases, "purchase_id")
        .groupBy("purchase_date", "category")
        .agg(
            F.count_if(~F.col("is_late")).alias("n_purchases"),
            F.count_if("is_late").alias("n_late"),
            F.coalesce(F.sum("purchase_amount"), F.lit(0.0)).alias("revenue"),
            F.sum(features.is_high_spender()).alias("n_high_spend"),
            F.sum(features.is_low_rating()).alias("n_low_rating"),
        )
    )
    quarantined = deduplicate_stream(
        purchases.where(F.col("purchased_at").isNull() | is_late), "purchase_id"
    )
    totals_table = Table(spark, f"{folder}/daily_totals")
    flows = {
        "totals": build_upsert_flow(
            daily_totals, totals_table, ["purchase_date", "category"]
        ),
        "set_aside": build_append_flow(
            quarantined, Table(spark, f"{folder}/set_aside_purchases")
        ),
    }
    run(flows, folder, every)
    return totals_table.read()


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record each customer's inactivity gaps of more than 90 days, and when they ended, in ``alerts``.

    The streaming state holds each customer's purchase dates. Each micro-batch recomputes the alerts
    of its customers, retracting any that a late-arriving purchase invalidates. It also updates customers
    who became inactive as the latest purchase date (stored in ``horizon``) advanced. These are looked up
    in ``recent_buyers``, which is partitioned by day so that only newly expired partitions are read.
    """
    folder = resolve_output_folder(spark, output_dir)
    customer_gaps = collect_purchase_dates(
        stream_input(spark, data_dir, "purchase_log")
    ).withColumn("pauses", find_inactivity_gaps(F.col("days")))
    alerts_table, latest_date_table = (
        Table(spark, f"{folder}/{name}") for name in ("alerts", "horizon")
    )
    buyer_index = RecentBuyerIndex(spark, f"{folder}/recent_buyers")
    alerts_table.create(ALERT_SCHEMA, [KEY])
    latest_date_table.create("date date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored(batch_df, spark) as updated_buyers:
            previous_date = latest_date_table.read().agg(F.max("date")).first()[0]
            latest_date = updated_buyers.agg(
                F.greatest(F.max(F.array_max("days")), F.lit(previous_date))
            ).first()[0]
            affected_buyers = updated_buyers.drop("days")
            if previous_date and (
                newly_inactive := buyer_index.falling_silent(previous_date, latest_date)
            ):
                affected_buyers = affected_buyers.union(
                    newly_inactive.join(updated_buyers, KEY, "left_anti")
                )
            buyer_index.note(updated_buyers, latest_date, batch_id)
            alerts_table.merge(
                _build_alerts(affected_buyers, latest_date),
                F.col("last_purchase_date").isNull(),
            )
            # Write the latest date last so that a retried batch finds the same newly inactive customers.
            if latest_date != previous_date:
                latest_date_table.replace(
                    create_local_df(spark, [(latest_date,)], "date date")
                )

    run({"lapses": StreamFlow(customer_gaps, process_batch)}, folder, every)
    return alerts_table.read()


class RecentBuyerIndex:
    """Index of buyers, partitioned by purchase date, that tracks whether each date is the buyer's latest.

    The index is append-only and the entry with the highest batch ID takes precedence, so retried or partially
    written batches are safe. A partition is never read again once it is over 90 days behind the latest purchase date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def note(
        self, buyers: DataFrame, latest_date: dt.date | None, batch_id: int
    ) -> None:
        """Append each buyer's ``pauses`` under their last purchase date, and tombstone their other unexpired dates."""
        unexpired_dates = F.filter(
            "days",
            lambda day: F.datediff(F.lit(latest_date).cast("date"), day) <= LAPSE_DAYS,
        )
        entries = buyers.withColumn("date", F.explode(unexpired_dates)).select(
            F.unix_date("date").alias("day"),
            KEY,
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.when(F.col("date") == F.array_max("days"), F.col("pauses")).alias(
                "pauses"
            ),
        )
        entries.hint("rebalance", "day").write.partitionBy("day").parquet(
            self.folder, mode="append"
        )

    def falling_silent(
        self, previous_date: dt.date, latest_date: dt.date
    ) -> DataFrame | None:
        """Return buyers who became inactive between the dates, with their ``pauses``, or None if no partition expired."""
        start_day, end_day = (
            (date - EPOCH).days - LAPSE_DAYS for date in (previous_date, latest_date)
        )
        expired_partitions = {f"day={day}" for day in range(start_day, end_day)} & set(
            list_names(self.spark, self.folder)
        )
        if not expired_partitions:
            return None
        entries = self.spark.read.option("basePath", self.folder).parquet(
            *(f"{self.folder}/{partition}" for partition in expired_partitions)
        )
        latest_entries = entries.groupBy(KEY, "day").agg(
            F.max_by("pauses", "batch_id").alias("pauses")
        )
        return latest_entries.where(F.col("pauses").isNotNull()).drop("day")


def _build_alerts(buyers: DataFrame, latest_date: dt.date | None) -> DataFrame:
    """Return all alerts for these customers. A customer with no alerts gets one row with null dates."""
    alert_gaps = F.filter(
        "pauses",
        lambda gap: gap.next_purchase_date.isNotNull()
        | (
            F.datediff(F.lit(latest_date).cast("date"), gap.last_purchase_date)
            > LAPSE_DAYS
        ),
    )
    return buyers.select(KEY, F.inline_outer(alert_gaps)).withColumn(
        "inactive_from", F.date_add("last_purchase_date", LAPSE_DAYS + 1)
    )


def stream_return_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert every return into ``returns``, matched to its purchase if returned within 30 days.

    Spark's stream-stream outer join requires watermarks, which would drop late rows. Instead, each
    purchase is held in streaming state and emitted whenever it or one of its returns arrives.
    Returns that arrive before their purchase are buffered in ``waiting_returns`` and retried when it arrives.
    """
    folder = resolve_output_folder(spark, output_dir)
    purchases = stream_input(spark, data_dir, "purchase_log")
    returns = stream_input(spark, data_dir, "return_log").select(
        "return_id", "purchase_id", "returned_at"
    )
    purchase_details = purchases.select(
        "purchase_id", F.struct("purchased_at", KEY, "category").alias("purchase")
    )
    events = purchase_details.unionByName(
        returns.select("purchase_id"), allowMissingColumns=True
    )
    purchase_state = events.groupBy("purchase_id").agg(
        F.max("purchase").alias("purchase")
    )
    matches_table = Table(spark, f"{folder}/returns")
    pending_table = Table(spark, f"{folder}/waiting_returns")
    matches_table.create(MATCH_SCHEMA, ["return_id"])
    pending_table.create(returns.schema, ["return_id"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with stored(batch_df, spark) as materialized_df:
            new_returns = materialized_df.where(F.col("return_id").isNotNull()).select(
                *returns.columns
            )
            known_purchases = materialized_df.where(
                F.col("purchase").isNotNull()
            ).select(*purchase_details.columns)
            with stored(
                _join_returns_to_purchases(
                    new_returns, pending_table.read(), known_purchases
                )
            ) as joined_returns:
                # Write the match before deleting the return from the pending table.
                matches_table.merge(_format_return_matches(joined_returns))
                pending_table.merge(
                    joined_returns.where("was_waiting OR NOT is_settled"),
                    F.col("is_settled"),
                )

    run(
        {
            "returns": StreamFlow(
                purchase_state.unionByName(returns, allowMissingColumns=True),
                process_batch,
            )
        },
        folder,
        every,
    )
    return matches_table.read()


def _join_returns_to_purchases(
    new_returns: DataFrame, pending_returns: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Deduplicate returns and join each to its ``purchase``, omitting pending returns that still have none.

    ``is_settled`` is true when no future record can change the return's match.
    """
    all_returns = pending_returns.withColumn("was_waiting", F.lit(True)).union(
        new_returns.withColumn("was_waiting", F.lit(False))
    )
    deduplicated = all_returns.groupBy(*new_returns.columns).agg(
        F.max("was_waiting").alias("was_waiting")
    )
    is_settled = F.col("purchase").isNotNull() | ~all_not_null(
        ["purchase_id", "returned_at"]
    )
    return (
        skewed_lookup_join(
            deduplicated,
            purchases,
            "purchase_id",
            find_hot_keys(all_returns, "purchase_id"),
        )
        .withColumn("is_settled", is_settled)
        .where("is_settled OR NOT was_waiting")
    )


def _format_return_matches(returns: DataFrame) -> DataFrame:
    delay_micros = micros_between("purchase.purchased_at", "returned_at")
    is_matched = F.coalesce(
        delay_micros.between(0, RETURN_WINDOW_HOURS * MICROS_PER_HOUR), F.lit(False)
    )
    return returns.select(
        "return_id",
        "purchase_id",
        is_matched.alias("matched"),
        *(
            F.when(is_matched, F.col(f"purchase.{name}")).alias(name)
            for name in (KEY, "category")
        ),
        F.when(is_matched, floor_div(delay_micros, F.lit(24 * MICROS_PER_HOUR)))
        .cast("int")
        .alias("days_to_return"),
    )
