"""Churn reports by segment. Each report is a single aggregation with partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import is_binary
from holdfast.operators.profiling import MAIN_MEASURES
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import KEY, LABEL

# Maps each reported mean to (source column, decimal places).
REPORTED_MEANS = {
    "churn_rate": (LABEL, 3),
    "avg_rating": ("rating", 2),
    "avg_purchase": ("purchase_amount", 2),
    "avg_age": ("age", 1),
    "avg_days_inactive": ("days_since_last_purchase", 1),
    "avg_returns": ("returns", 2),
}
EXPLORATION_SEGMENTS = ("category", "device", "is_member", LABEL)
OVERALL = "overall"
CUBE_DIMENSIONS = ("category", "device", "payment_method", "is_member")


def churn_counts() -> list[Column]:
    """Return the aggregate expressions ``total`` and ``n_churned``."""
    return [
        F.count("*").alias("total"),
        F.count_if(F.col(LABEL) == 1).alias("n_churned"),
    ]


def partial_sums(means: Mapping[str, str]) -> list[Column]:
    """Return the churn counts, plus the sum and non-null count of each mean's source column."""
    sums = (F.sum(source).alias(f"sum_{name}") for name, source in means.items())
    counts = (F.count(source).alias(f"count_{name}") for name, source in means.items())
    return [*churn_counts(), *sums, *counts]


def pooled_mean(name: str) -> Column:
    """Compute the named mean by merging the partial aggregates from ``partial_sums``."""
    return F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep only rows whose churn label is 0 or 1."""
    return df.where(is_binary(LABEL))


def churned(customers: DataFrame, measures: Sequence[str] = MAIN_MEASURES) -> DataFrame:
    return customers.where(F.col(LABEL) == 1).select(KEY, *measures)


def compute_overall_churn(customers: DataFrame) -> DataFrame:
    """Return the row count, churned count and churn rate. The rate is null for an empty table."""
    return customers.agg(*churn_counts()).withColumn(
        "churn_rate", F.try_divide("n_churned", "total")
    )


def build_segment_report(
    customers: DataFrame,
    group_col: str,
    means: Sequence[str] = (),
    size: str | None = "total",
) -> DataFrame:
    """Return the row count (aliased as ``size``) and selected ``REPORTED_MEANS`` per ``group_col`` value, including null."""
    return customers.groupBy(group_col).agg(
        *([F.count("*").alias(size)] if size else []), *_rounded_means(means)
    )


def build_category_report(customers: DataFrame) -> DataFrame:
    return build_segment_report(
        customers,
        "category",
        ["churn_rate", "avg_rating", "avg_purchase"],
        "total_customers",
    )


def rank_top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a ``rank`` column. Only those rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def worst_categories(customers: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` categories with the highest rounded churn rate, breaking ties by name."""
    return rank_top_k(
        build_category_report(customers),
        [F.desc_nulls_last("churn_rate"), F.asc_nulls_last("category")],
        k,
    )


def build_exploration_report(
    customers: DataFrame, segments: Sequence[str] = EXPLORATION_SEGMENTS
) -> DataFrame:
    """Build one report per segment column plus an overall report, in long format, from a single scan.

    Rows are pre-aggregated per combination of segments, so only those few partial aggregates are
    replicated for each report. The overall row is present even for an empty table.
    """
    source_cols = {name: source for name, (source, _) in REPORTED_MEANS.items()}
    partial_aggs = customers.groupBy(*segments).agg(*partial_sums(source_cols))
    dimensions = {**{name: F.col(name) for name in segments}, OVERALL: F.lit("all")}
    default_overall_df = create_local_df(
        customers.sparkSession,
        [(OVERALL, "all", 0, 0)],
        "report string, segment string, total long, n_churned long",
    )
    return (
        stack_segments(partial_aggs, dimensions, "report")
        .unionByName(default_overall_df, allowMissingColumns=True)
        .groupBy("report", "segment")
        .agg(
            *_pooled_counts(),
            F.try_divide(F.sum("n_churned"), F.sum("total")).alias("churned_share"),
            *(
                F.round(pooled_mean(name), decimals).alias(name)
                for name, (_, decimals) in REPORTED_MEANS.items()
            ),
        )
    )


def stack_segments(
    df: DataFrame, dimensions: Mapping[str, Column], dimension_col: str = "dimension"
) -> DataFrame:
    """Explode each row once per dimension, adding the dimension name and its value as the string ``segment``."""
    segment_structs = [
        F.struct(
            F.lit(dimension).alias(dimension_col), value.cast("string").alias("segment")
        )
        for dimension, value in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*segment_structs)))


def build_segment_cube(
    customers: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate churn for every subset of the dimensions. ``rolled_up`` is a bitmask of the rolled-up dimensions.

    The input is pre-aggregated at the finest grain, because the cube replicates each row per grouping set.
    """
    means = {"churn_rate": LABEL, "avg_purchase": "purchase_amount"}
    partial_aggs = customers.groupBy(*dimensions).agg(*partial_sums(means))
    cube = partial_aggs.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *_pooled_counts(),
        *(pooled_mean(name).alias(name) for name in means),
    )
    return cube.select("rolled_up", *dimensions, "total", "n_churned", *means)


def compute_monthly_trend(customers: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compute the churn rate per purchase month, with the pooled trailing rate and the rate a year earlier."""
    monthly_churn = (
        filter_labelled(customers)
        .where(F.col("purchase_date").isNotNull())
        .groupBy(
            F.year("purchase_date").alias("purchase_year"),
            F.month("purchase_date").alias("purchase_month"),
        )
        .agg(*churn_counts())
        .withColumn("churn_rate", F.col("n_churned") / F.col("total"))
    )
    # There is only one row per calendar month, so an unpartitioned window stays small.
    month_window = Window.orderBy(F.col("purchase_year") * 12 + F.col("purchase_month"))
    trailing_window = month_window.rangeBetween(1 - trailing_months, 0)
    return monthly_churn.select(
        "*",
        (
            F.sum("n_churned").over(trailing_window)
            / F.sum("total").over(trailing_window)
        ).alias("trailing_rate"),
        F.max("churn_rate")
        .over(month_window.rangeBetween(-12, -12))
        .alias("year_ago_rate"),
    )


def _pooled_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total", "n_churned")]


def _rounded_means(names: Sequence[str]) -> list[Column]:
    return [
        F.round(F.avg(REPORTED_MEANS[name][0]), REPORTED_MEANS[name][1]).alias(name)
        for name in names
    ]
