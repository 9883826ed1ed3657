"""Reporting jobs for the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.features import behaviour_flags
from holdfast.operators import (
    associations,
    churn_factors,
    clustering,
    profiling,
    reports,
    splits,
)
from holdfast.operators.preparation import NUMERIC_INPUTS, with_features
from holdfast.operators.validation import filter_usable
from holdfast.sources.files import resolve_output_folder
from holdfast.sources.inputs import read_customers
from holdfast.sources.schemas import LABEL, NUMERIC_ATTRIBUTES
from holdfast.sources.table import publish, publish_all

REPORT_TABLES = {
    f"report_{name}": name for name in (*reports.EXPLORATION_SEGMENTS, reports.OVERALL)
}


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of the six main customer measures."""
    return profiling.describe(read_customers(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's median, quartiles and tail percentiles for churned and retained customers."""
    return profiling.estimate_quantiles_by_label(read_customers(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churned customers with their main measures."""
    return reports.churned(read_customers(spark, data_dir))


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by churn label."""
    return reports.build_segment_report(
        read_customers(spark, data_dir), LABEL, size="count"
    )


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total customer count, churned count and overall churn rate."""
    return reports.compute_overall_churn(read_customers(spark, data_dir))


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, churn rate, mean rating and mean purchase per product category."""
    return reports.build_category_report(read_customers(spark, data_dir))


def top_churn_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten categories with the highest churn rate."""
    return reports.worst_categories(read_customers(spark, data_dir))


def churn_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and churn rate per device."""
    return reports.build_segment_report(
        read_customers(spark, data_dir), "device", ["churn_rate"]
    )


def churn_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, churn rate and mean purchase for members and non-members."""
    return reports.build_segment_report(
        read_customers(spark, data_dir), "is_member", ["churn_rate", "avg_purchase"]
    )


def churned_vs_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean age, days inactive and returns of churned and retained customers."""
    metrics = ["avg_age", "avg_days_inactive", "avg_returns"]
    return reports.build_segment_report(
        read_customers(spark, data_dir), LABEL, metrics, size=None
    )


def explore_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report churn overall and by category, device, membership and label, publishing each as ``report_<name>``."""
    return publish_exploration(
        read_customers(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def publish_exploration(
    customers: DataFrame, folder: str, label: str | None = None
) -> DataFrame:
    """Publish each exploratory report as a separate table, scanning the customers only once."""
    combined_df = checkpoint(reports.build_exploration_report(customers))
    tables = {
        table: combined_df.where(F.col("report") == name).drop("report")
        for table, name in REPORT_TABLES.items()
    }
    publish_all(tables, folder, label)
    return combined_df


def churn_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn for every combination of category, device, payment method and membership, with subtotals."""
    return reports.build_segment_cube(read_customers(spark, data_dir))


def churn_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by purchase month, with a three-month rolling rate and a year-over-year comparison."""
    return reports.compute_monthly_trend(read_customers(spark, data_dir))


def rule_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rule-based churn risk score and number of triggered risk flags."""
    return churn_factors.compute_risk_scores(read_customers(spark, data_dir))


def churn_by_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate, lift and share of total churn for each combination of the five behaviour flags."""
    return churn_factors.churn_by_flag_combination(read_customers(spark, data_dir))


def inactivity_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience size and churners captured at each inactivity threshold from 0 to 364 days."""
    return churn_factors.sweep_inactivity_cutoffs(read_customers(spark, data_dir))


def engagement_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and spend per engagement decile, from least to most engaged."""
    return churn_factors.churn_by_engagement(read_customers(spark, data_dir))


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between churn and each of eight customer segmentations."""
    return churn_factors.chi_square_tests(read_customers(spark, data_dir))


def reengagement_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the campaign list as ``audience``: retained customers inactive for at least 60 days."""
    audience = churn_factors.build_campaign_audience(read_customers(spark, data_dir))
    return publish(audience, resolve_output_folder(spark, output_dir), "audience")


def best_flag_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each numeric column's best split point for separating churners, to validate the flag thresholds."""
    return splits.find_best_splits(read_customers(spark, data_dir))


def churn_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable three-level decision tree that describes the highest- and lowest-churn segments."""
    return splits.fit_rule_tree(read_customers(spark, data_dir))


def input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the churn label."""
    return associations.compute_correlations(
        with_features(filter_usable(read_customers(spark, data_dir))),
        [*NUMERIC_INPUTS, LABEL],
    )


def churn_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn odds ratio of each measure and flag, controlling for the others, with standard errors."""
    flags = behaviour_flags()
    flagged_df = filter_usable(read_customers(spark, data_dir)).withColumns(flags)
    return associations.compute_odds_ratios(flagged_df, [*NUMERIC_ATTRIBUTES, *flags])


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five behavioural segments, numbered by increasing inactivity, with churn rates."""
    return clustering.assign_behavioural_segments(
        filter_usable(read_customers(spark, data_dir))
    )
