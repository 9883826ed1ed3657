"""Build customer records, retention and revenue metrics from the raw purchase and return logs.

The guest account is a hot key that can make up a large share of a log. To avoid skew, purchases
are first reduced to one row per customer and day or month, using partial aggregation before the
shuffle. Each customer then has at most one row per calendar day. Dates are UTC.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import get_shuffle_partitions
from holdfast.functions.columns import flag, all_not_null
from holdfast.functions.dates import month_number, month_start, utc_date
from holdfast.functions.features import Thresholds
from holdfast.functions.risk import rule_risk_score
from holdfast.operators.skew import find_hot_keys
from holdfast.sources.schemas import KEY

LAPSE_DAYS = Thresholds.inactive_days
# HLL sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_LG_K = 14


def filter_attributed_purchases(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-null customer key and timestamp, and add ``purchase_date``."""
    return purchases.where(all_not_null([KEY, "purchased_at"])).withColumn(
        "purchase_date", utc_date("purchased_at")
    )


def latest_purchase_date(purchases: DataFrame) -> Column:
    """Return the latest attributed purchase date as a scalar subquery, for use as the as-of date."""
    return filter_attributed_purchases(purchases).agg(F.max("purchase_date")).scalar()


def collect_purchase_dates(purchases: DataFrame) -> DataFrame:
    """Collect each customer's sorted distinct purchase dates as ``days``, from batch or streaming input."""
    return (
        filter_attributed_purchases(purchases)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_set("purchase_date")).alias("days"))
    )


def find_inactivity_gaps(purchase_dates: Column) -> Column:
    """Return consecutive purchase date pairs more than ``LAPSE_DAYS`` apart, plus the last date paired with null."""
    intervals = F.transform(
        purchase_dates,
        lambda day, i: F.struct(
            day.alias("last_purchase_date"),
            F.get(purchase_dates, i + 1).alias("next_purchase_date"),
        ),
    )
    return F.filter(
        intervals,
        lambda interval: interval.next_purchase_date.isNull()
        | (
            F.datediff(interval.next_purchase_date, interval.last_purchase_date)
            > LAPSE_DAYS
        ),
    )


def customer_records(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Return each customer's latest purchase, the days since it, and counts of earlier and returned purchases.

    Duplicates cannot change which purchase is the latest, so it is selected during the scan. Only the counts
    require shuffling every purchase, and that shuffle omits the detail columns.
    """
    purchase_cols = [
        "category",
        "purchase_amount",
        "quantity",
        "rating",
        "review_length",
    ]
    payment_cols = ["discount_used", "payment_method", "device", "purchase_date"]
    attributed_purchases = (
        filter_attributed_purchases(purchases)
        .withColumn("review_length", F.length("review_text"))
        .select("purchase_id", KEY, "purchased_at", *purchase_cols, *payment_cols)
    )
    # Spark applies the window group limit in each task before the shuffle, so the guest account causes no skew.
    recency_window = Window.partitionBy(KEY).orderBy(
        F.desc("purchased_at"), F.desc("purchase_id")
    )
    latest_purchases = attributed_purchases.withColumn(
        "place", F.row_number().over(recency_window)
    ).where("place = 1")
    buyers = latest_purchases.join(
        _count_purchases(
            attributed_purchases, returns, find_hot_keys(purchases, "purchase_id")
        ),
        KEY,
    )
    # Adding zero normalises -0.0 to 0.0.
    return buyers.withColumn("purchase_amount", F.col("purchase_amount") + 0.0).select(
        KEY,
        *purchase_cols,
        F.datediff(latest_purchase_date(purchases), "purchase_date").alias(
            "days_since_last_purchase"
        ),
        "total_past_purchases",
        "returns",
        *payment_cols,
    )


def _count_purchases(
    purchases: DataFrame, returns: DataFrame, hot_purchase_ids: list
) -> DataFrame:
    """Each buyer's ``total_past_purchases`` and ``returns``. Rows that agree in all columns count once."""
    detail_cols = [
        name for name in purchases.columns if name not in ("purchase_id", KEY)
    ]
    # The hash only has to distinguish rows with the same purchase ID and customer. It skips nulls, so hash null flags too.
    hashed_df = purchases.select(
        "purchase_id",
        KEY,
        F.xxhash64(*detail_cols, *map(F.isnull, detail_cols)).alias("details"),
    )
    # Share one shuffle on purchase_id between the distinct and the join, unless a hot key would skew it.
    if not hot_purchase_ids:
        hashed_df = hashed_df.repartition(
            get_shuffle_partitions(hashed_df.sparkSession), "purchase_id"
        )
    # A shuffle hash join avoids sorting the purchases, and each task hashes only its partition of the distinct returned IDs.
    returned_ids = (
        returns.select("purchase_id", F.lit(1).alias("returned"))
        .distinct()
        .hint("shuffle_hash")
    )
    return (
        hashed_df.distinct()
        .join(returned_ids, "purchase_id", "left")
        .groupBy(KEY)
        .agg(
            (F.count("*") - 1).alias("total_past_purchases"),
            F.count("returned").alias("returns"),
        )
    )


def build_monthly_snapshots(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Build point-in-time features and a churn label for each active customer at every month end.

    Features include a purchase or return only once it has been received. The label looks 90 days ahead at
    all purchases, including late-arriving ones, and is null if the log ends before that period does.
    """
    return_months = returns.groupBy("purchase_id").agg(
        F.min(month_number(utc_date("received_at"))).alias("returned_in")
    )
    available_month = month_number(F.greatest("purchase_date", utc_date("received_at")))
    detail_cols = ["purchase_date", "purchase_amount", "rating"]
    deduplicated_df = (
        filter_attributed_purchases(purchases)
        .select("purchase_id", KEY, available_month.alias("month"), *detail_cols)
        .distinct()
    )
    joined_df = deduplicated_df.join(return_months, "purchase_id", "left").withColumn(
        "made_in", month_number("purchase_date")
    )
    # Emit one event per purchase, and one for its return in the first month when both are available. A
    # late-arriving purchase also emits a backdated event in its purchase month, used only for the labels.
    is_purchase, is_return, is_backdated = (
        F.col("event") == event_type for event_type in range(3)
    )
    is_late = F.col("made_in") < F.col("month")
    event_month = F.when(is_return, F.greatest("month", "returned_in")).when(
        is_backdated, F.col("made_in")
    )
    events = (
        joined_df.withColumn("event", F.explode(F.lit([0, 1, 2])))
        .where(
            is_purchase
            | (is_return & F.col("returned_in").isNotNull())
            | (is_backdated & is_late)
        )
        .select(
            KEY,
            event_month.otherwise(F.col("month")).alias("month"),
            is_return.alias("is_return"),
            F.when(
                is_backdated | (is_purchase & ~is_late), F.col("purchase_date")
            ).alias("made_on"),
            *(F.when(is_purchase, F.col(name)).alias(name) for name in detail_cols),
        )
    )
    aggregates = {
        "n_purchases": F.count("purchase_date"),
        "n_returned": F.count_if("is_return"),
        "total_spent": F.sum("purchase_amount"),
        "stars": F.sum("rating"),
        "n_rated": F.count("rating"),
    }
    monthly_df = events.groupBy(KEY, "month").agg(
        F.min("made_on").alias("first_made"),
        F.max("purchase_date").alias("last_known"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    customer_window = Window.partitionBy(KEY).orderBy("month")
    running_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = monthly_df.select(
        KEY,
        "month",
        F.lead("month").over(customer_window).alias("next_month"),
        F.expr("lead(first_made) IGNORE NULLS")
        .over(customer_window)
        .alias("next_purchase"),
        F.max("last_known").over(running_window).alias("last_purchase"),
        *(F.sum(name).over(running_window).alias(name) for name in aggregates),
    )
    cumulative_df = cumulative_df.where(F.col("last_purchase").isNotNull()).withColumn(
        "horizon", latest_purchase_date(purchases)
    )

    last_active_date = F.least(F.date_add("last_purchase", LAPSE_DAYS), "horizon")
    last_snapshot_month = F.least(
        F.col("next_month") - 1, month_number(F.date_add(last_active_date, 1)) - 1
    )
    snapshots = cumulative_df.where(F.col("month") <= last_snapshot_month).withColumn(
        "end_of", F.explode(F.sequence("month", last_snapshot_month))
    )
    snapshot_date = F.col("snapshot_date")
    is_churned = F.col("next_purchase").isNull() | (
        F.datediff("next_purchase", snapshot_date) > LAPSE_DAYS
    )
    return snapshots.withColumn(
        "snapshot_date", F.last_day(month_start(F.col("end_of")))
    ).select(
        snapshot_date,
        KEY,
        F.datediff(snapshot_date, "last_purchase").alias("days_since_last_purchase"),
        "n_purchases",
        "n_returned",
        "total_spent",
        F.try_divide("stars", "n_rated").alias("avg_rating"),
        F.when(
            F.date_add(snapshot_date, LAPSE_DAYS) <= F.col("horizon"), flag(is_churned)
        ).alias("churned"),
    )


def compute_monthly_customer_flow(purchases: DataFrame) -> DataFrame:
    """Count active, new, lapsed and won-back customers at the end of each month in the log."""
    # A purchase keeps its customer active from the purchase month until the month in which they would lapse.
    active_spans = (
        filter_attributed_purchases(purchases)
        .groupBy(KEY, month_number("purchase_date").alias("month"))
        .agg(
            month_number(F.date_add(F.max("purchase_date"), LAPSE_DAYS + 1)).alias(
                "lapse"
            )
        )
    )
    customer_window = Window.partitionBy(KEY).orderBy("month")
    previous_lapse = F.lag("lapse").over(customer_window)
    next_month = F.lead("month").over(customer_window)
    transitions = {
        "n_new": previous_lapse.isNull(),
        "n_lapsed": next_month.isNull() | (next_month > F.col("lapse")),
        "n_won_back": previous_lapse < F.col("month"),
    }
    transition_counts = (
        active_spans.withColumns(transitions)
        .groupBy("month", "lapse")
        .agg(*(F.count_if(name).alias(name) for name in transitions))
    )

    # Only a few rows per calendar month remain, so unpartitioned windows are safe. To fill in missing
    # months, explode each row through the later of its lapse month and the next month with a purchase.
    month_window = Window.orderBy("month")
    final_month = F.max("month").over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    fill_end_month = F.least(
        F.greatest("lapse", F.lead("month").over(month_window)), final_month
    )
    is_effective_month = {
        name: F.col("current") == F.col("lapse" if name == "n_lapsed" else "month")
        for name in transitions
    }
    monthly_df = (
        transition_counts.withColumn("reach", fill_end_month)
        .withColumn("current", F.explode(F.sequence("month", "reach")))
        .groupBy("current")
        .agg(
            *(
                F.sum(F.when(is_effective_month[name], F.col(name)).otherwise(0)).alias(
                    name
                )
                for name in transitions
            )
        )
    )
    net_change = F.col("n_new") + F.col("n_won_back") - F.col("n_lapsed")
    n_active = F.sum(net_change).over(Window.orderBy("current"))
    return monthly_df.select(
        month_start(F.col("current")).alias("month_start"),
        n_active.alias("n_active"),
        *transitions,
        F.try_divide("n_lapsed", n_active - net_change).alias("churn_rate"),
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute the share of each first-purchase cohort that buys in each subsequent month of the log."""
    buyer_counts = (
        filter_attributed_purchases(purchases)
        .groupBy(KEY)
        .agg(F.collect_set(month_number("purchase_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .count()
    )
    buyers_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    # The unpartitioned window sees only one row per cohort, each with at most one map entry per month.
    month_offsets = F.sequence(F.lit(0), F.col("final") - F.col("cohort"))
    cohort_size, n_buying = (
        F.try_element_at("buyers", month)
        for month in (F.col("cohort"), F.col("cohort") + F.col("age"))
    )
    return (
        buyer_counts.groupBy("cohort")
        .agg(buyers_by_month.alias("buyers"), F.max("month").alias("last"))
        .withColumn("final", F.max("last").over(Window.partitionBy()))
        .withColumn("age", F.explode(month_offsets))
        .select(
            month_start(F.col("cohort")).alias("cohort_month"),
            F.col("age").alias("months_since"),
            cohort_size.alias("cohort_size"),
            F.coalesce(n_buying, F.lit(0)).alias("n_buying"),
        )
        .withColumn("retention", F.col("n_buying") / F.col("cohort_size"))
    )


def compute_survival_curves(
    purchases: DataFrame, customers: DataFrame, group_col: str = "is_member"
) -> DataFrame:
    """Compute the Kaplan-Meier curve of time from first purchase to first lapse for each value of ``group_col``.

    Customers who have not lapsed by the end of the log are right-censored at that date.
    """
    first_lapse_date = F.date_add(
        find_inactivity_gaps(F.col("days"))[0].last_purchase_date, LAPSE_DAYS + 1
    )
    buyers = collect_purchase_dates(purchases).select(
        KEY,
        F.col("days")[0].alias("start"),
        first_lapse_date.alias("lapse"),
        latest_purchase_date(purchases).alias("horizon"),
    )
    has_lapsed = F.col("lapse") <= F.col("horizon")
    event_counts = (
        buyers.join(customers.select(KEY, group_col), KEY, "left")
        .groupBy(
            group_col,
            F.datediff(F.least("lapse", "horizon"), "start").alias("tenure_days"),
        )
        .agg(
            F.count_if(has_lapsed).alias("n_lapsed"),
            F.count_if(~has_lapsed).alias("n_censored"),
        )
    )
    # Each group now has at most one row per day of tenure, so the window partitions stay small.
    group_window = Window.partitionBy(group_col)
    n_at_risk = F.sum(F.col("n_lapsed") + F.col("n_censored")).over(
        group_window.orderBy(F.desc("tenure_days"))
    )
    return event_counts.select(
        group_col, "tenure_days", n_at_risk.alias("n_at_risk"), "n_lapsed", "n_censored"
    ).withColumn(
        "survival",
        F.product(1 - F.col("n_lapsed") / F.col("n_at_risk")).over(
            group_window.orderBy("tenure_days")
        ),
    )


def compute_risk_weighted_revenue(
    purchases: DataFrame, returns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute revenue net of returns per year and category, and revenue at risk weighted by customer risk score."""
    segment_cols = ["purchase_year", "category"]
    unreturned_purchases = (
        purchases.where(F.col("purchase_amount").isNotNull())
        .withColumn("purchase_year", F.year(utc_date("purchased_at")))
        .select("purchase_id", KEY, *segment_cols, "purchase_amount")
        .dropDuplicates(["purchase_id"])
        .join(returns.select("purchase_id").distinct(), "purchase_id", "left_anti")
    )
    customer_spend = unreturned_purchases.groupBy(KEY, *segment_cols).agg(
        F.count("*").alias("n"), F.sum("purchase_amount").alias("amount")
    )
    risk = F.col("risk")
    return (
        customer_spend.join(
            customers.select(KEY, rule_risk_score().alias("risk")), KEY, "left"
        )
        .groupBy(*segment_cols)
        .agg(
            F.sum("n").alias("n_purchases"),
            F.sum(flag(risk.isNull()) * F.col("n")).alias("n_unmatched"),
            F.sum("amount").alias("revenue"),
            F.sum(F.col("amount") * F.coalesce(risk, F.lit(0.0))).alias(
                "revenue_at_risk"
            ),
        )
    )


def estimate_distinct_buyers(
    purchases: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Estimate monthly and trailing-period distinct buyers, by category and overall, using HLL sketches.

    Only one small sketch per month and category is shuffled; all rollups are unions of those sketches.
    """
    sketches = (
        filter_attributed_purchases(purchases)
        .groupBy(month_number("purchase_date").alias("month"), "category")
        .agg(F.hll_sketch_agg(F.xxhash64(KEY), SKETCH_LG_K).alias("sketch"))
    )
    is_all_categories = F.col("all_categories")
    is_current_month = F.col("age") == 0
    return (
        sketches.withColumn("all_categories", F.explode(F.lit([False, True])))
        .withColumn("age", F.explode(F.lit(list(range(trailing_months)))))
        .groupBy(
            month_start(F.col("month") + F.col("age")).alias("month_start"),
            "all_categories",
            F.when(~is_all_categories, F.col("category")).alias("category"),
        )
        .agg(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_current_month, F.col("sketch")))
            ).alias("buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"buyers_{trailing_months}m"
            ),
        )
        .where(F.col("buyers") > 0)
    )
