"""Churn factor analysis by behaviour flags, inactivity, engagement and segment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions import features
from holdfast.functions.columns import decile
from holdfast.functions.risk import rule_risk_score, count_matched_rules
from holdfast.operators.ordering import with_row_numbers, running_totals
from holdfast.operators.reports import (
    churn_counts,
    filter_labelled,
    partial_sums,
    pooled_mean,
    stack_segments,
)
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import KEY, LABEL, TEXT_ATTRIBUTES

INACTIVE_DAYS_COL = "days_since_last_purchase"


def compute_risk_scores(customers: DataFrame) -> DataFrame:
    return customers.select(
        KEY,
        rule_risk_score().alias("risk"),
        count_matched_rules().alias("n_conditions"),
    )


def churn_by_flag_combination(
    customers: DataFrame, thresholds: features.Thresholds = features.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the churn rate for each combination of behaviour flags, and its lift over all labelled customers."""
    flags = [
        column.alias(name)
        for name, column in features.behaviour_flags(thresholds).items()
    ]
    # The unpartitioned window is safe: five flags produce at most 32 rows.
    global_window = Window.partitionBy()
    total_churned = F.sum("n_churned").over(global_window)
    churn_rate = F.col("n_churned") / F.col("total")
    return (
        filter_labelled(customers)
        .groupBy(*flags)
        .agg(*churn_counts())
        .select(
            "*",
            churn_rate.alias("churn_rate"),
            F.try_divide(
                churn_rate, total_churned / F.sum("total").over(global_window)
            ).alias("lift"),
            F.try_divide("n_churned", total_churned).alias("churn_share"),
        )
    )


def sweep_inactivity_cutoffs(customers: DataFrame, max_cutoff: int = 364) -> DataFrame:
    """For each cutoff from 0 to ``max_cutoff`` days, count the customers inactive for longer and how many churned."""
    # Clamp out-of-range values: those beyond either end fall on the same side of every cutoff.
    clamped_days = F.least(
        F.greatest(F.col(INACTIVE_DAYS_COL), F.lit(0)), F.lit(max_cutoff + 1)
    )
    counts_by_day = (
        filter_labelled(customers)
        .where(F.col(INACTIVE_DAYS_COL).isNotNull())
        .groupBy(clamped_days.alias("cutoff"))
        .agg(*churn_counts())
    )
    cutoffs = customers.sparkSession.range(0, max_cutoff + 2, numPartitions=1)
    # The unpartitioned window is safe: there is only one row per cutoff.
    cutoff_window = Window.orderBy("cutoff")
    above_cutoff = cutoff_window.rowsBetween(1, Window.unboundedFollowing)
    up_to_cutoff = cutoff_window.rowsBetween(Window.unboundedPreceding, 0)
    n_targeted = F.sum("total").over(above_cutoff)
    true_positives = F.sum("n_churned").over(above_cutoff)
    false_negatives = F.sum("n_churned").over(up_to_cutoff)
    return (
        cutoffs.select(F.col("id").cast("int").alias("cutoff"))
        .join(counts_by_day, "cutoff", "left")
        .fillna(0)
        .select(
            "cutoff",
            n_targeted.alias("n_targeted"),
            true_positives.alias("n_churned"),
            F.try_divide(true_positives, n_targeted).alias("churn_rate"),
            F.try_divide(true_positives, true_positives + false_negatives).alias(
                "recall"
            ),
            F.try_divide(false_negatives, F.sum("total").over(up_to_cutoff)).alias(
                "rest_rate"
            ),
        )
        .where(F.col("cutoff") <= max_cutoff)
    )


def churn_by_engagement(customers: DataFrame) -> DataFrame:
    """Compute churn and spending per ascending engagement score decile, breaking ties by customer key.

    Scores have two decimal places, so the table aggregates to a few thousand rows. Only customers
    whose score spans a decile boundary (at most nine scores) need to be sorted.
    """
    mean_cols = {"churn_rate": LABEL, "avg_purchase": "purchase_amount"}
    scored = customers.select(
        KEY, features.engagement_score().alias("score"), *mean_cols.values()
    )
    sums_by_score = (
        scored.groupBy("score")
        .agg(*partial_sums(mean_cols))
        .where(F.col("score").isNotNull())
    )
    n_before = F.col("cum_total") - F.col("total")
    score_stats = checkpoint(
        running_totals(sums_by_score, [], ["score"], ["total"]).withColumns(
            {"n_before": n_before, "decile": decile(n_before + 1, F.col("all_total"))}
        )
    )
    spans_boundary = F.col("decile") != decile(F.col("cum_total"), F.col("all_total"))
    boundary_scores = F.broadcast(
        score_stats.where(spans_boundary).select("score", "n_before", "all_total")
    )
    boundary_sums = (
        with_row_numbers(scored.join(boundary_scores, "score"), ["score"], [KEY])
        .groupBy(
            "score",
            decile(F.col("n_before") + F.col("place"), F.col("all_total")).alias(
                "decile"
            ),
        )
        .agg(*partial_sums(mean_cols))
    )
    return (
        boundary_sums.union(
            score_stats.where(~spans_boundary).select(*boundary_sums.columns)
        )
        .groupBy("decile")
        .agg(
            F.sum("total").alias("total"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *(pooled_mean(name).alias(name) for name in mean_cols),
        )
    )


def chi_square_dimensions() -> dict[str, Column]:
    return {
        **{
            name: F.col(name)
            for name in (*TEXT_ATTRIBUTES, "is_member", "discount_used")
        },
        "purchase_month": features.purchase_month(),
        "purchase_day": features.purchase_day(),
    }


def chi_square_tests(
    customers: DataFrame, dimensions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Run Pearson's chi-square test of independence between each dimension and churn, and report Cramer's V.

    For a binary label, the statistic is the weighted sum of squared deviations of the segment churn
    rates from the overall rate p, divided by p(1 - p).
    """
    dimensions = dimensions or chi_square_dimensions()
    segment_counts = (
        stack_segments(filter_labelled(customers), dimensions)
        .groupBy("dimension", "segment")
        .agg(*churn_counts())
        .where(F.col("segment").isNotNull())
    )
    overall_rates = segment_counts.groupBy("dimension").agg(
        (F.sum("n_churned") / F.sum("total")).alias("p")
    )
    p = F.col("p")
    residual = F.col("n_churned") - F.col("total") * p
    test_stats = (
        # Broadcast the overall rates, which have only one row per dimension.
        segment_counts.join(F.broadcast(overall_rates), "dimension")
        .groupBy("dimension")
        .agg(
            F.sum("total").alias("n_rows"),
            F.count("*").alias("n_segments"),
            F.sum(
                F.try_divide(residual * residual, F.col("total") * p * (1 - p))
            ).alias("statistic"),
        )
    )
    chi_square = F.when(F.col("n_segments") > 1, F.col("statistic"))
    return (
        create_local_df(
            customers.sparkSession, [(name,) for name in dimensions], "dimension string"
        )
        .join(test_stats, "dimension", "left")
        .fillna(0, ["n_rows", "n_segments"])
        .select(
            "dimension",
            "n_rows",
            "n_segments",
            chi_square.alias("chi_square"),
            F.when(chi_square.isNotNull(), F.col("n_segments") - 1).alias(
                "degrees_of_freedom"
            ),
            F.sqrt(F.try_divide(chi_square, "n_rows")).alias("cramers_v"),
        )
    )


def build_campaign_audience(customers: DataFrame, min_days: int = 60) -> DataFrame:
    """Select inactive customers not labelled as churned, ranked within each category by risk, then spending."""
    audience = customers.where(
        (F.col(INACTIVE_DAYS_COL) >= min_days) & ~F.col(LABEL).eqNullSafe(1)
    ).select(
        KEY,
        "category",
        INACTIVE_DAYS_COL,
        rule_risk_score().alias("risk"),
        "purchase_amount",
    )
    ranked = with_row_numbers(
        audience,
        ["category"],
        [F.desc("risk"), F.desc_nulls_last("purchase_amount"), KEY],
    )
    return ranked.select(
        KEY, "category", INACTIVE_DAYS_COL, "risk", F.col("place").alias("priority")
    )
