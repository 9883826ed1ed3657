"""Jobs that process the change feed and the purchase and return logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import stored
from holdfast.operators import changes, classifiers, forecasting, lifetime, purchases
from holdfast.operators.model_selection import QUALITY, TIMES
from holdfast.sources.files import resolve_output_folder
from holdfast.sources.inputs import read_customers, read_input
from holdfast.sources.local import create_local_df
from holdfast.sources.table import publish, publish_all


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``history`` table with every version of each record, for point-in-time reporting."""
    versions = changes.history(
        read_customers(spark, data_dir), read_input(spark, data_dir, "customer_updates")
    )
    return publish(versions, resolve_output_folder(spark, output_dir), "history")


def customer_records_from_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``buyers`` table: each customer's purchase, recency and return columns, derived from the logs."""
    records = purchases.customer_records(
        _read_purchases(spark, data_dir), read_input(spark, data_dir, "return_log")
    )
    return publish(records, resolve_output_folder(spark, output_dir), "buyers")


def churn_snapshots_from_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``snapshots`` table: month-end training rows, labelled by actual purchases in the next 90 days."""
    snapshots = purchases.build_monthly_snapshots(
        _read_purchases(spark, data_dir), read_input(spark, data_dir, "return_log")
    )
    return publish(snapshots, resolve_output_folder(spark, output_dir), "snapshots")


def forecast_churn_from_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast churn from the raw logs alone, training on past month-end snapshots and testing on a later one.

    ``snapshot_scores`` contains every snapshot with its split assignment and boosted-tree probability, and
    ``current_forecast`` contains the rows for the latest month end. ``forecast_quality`` reports test metrics and
    model timings. If the training data lacks either class, no model, probabilities or report row are produced.
    """
    folder = resolve_output_folder(spark, output_dir)
    snapshots = churn_snapshots_from_purchases(spark, data_dir, folder)
    timeline = forecasting.Timeline.of(snapshots)
    trial = forecasting.train_and_evaluate(
        snapshots, timeline, classifiers.boosted_trees()
    )
    scores = publish(
        forecasting.score_snapshots(snapshots, timeline, trial),
        folder,
        "snapshot_scores",
    )
    report_rows = (
        [
            (
                timeline.test_date,
                timeline.n_retained + timeline.n_churned,
                *trial.figures(),
            )
        ]
        if trial
        else []
    )
    tables = {
        "current_forecast": scores.where(
            F.col(forecasting.SNAPSHOT_DATE_COL) == F.lit(timeline.latest_date)
        ),
        "forecast_quality": create_local_df(
            spark, report_rows, f"test_date date, n_train bigint, {QUALITY}, {TIMES}"
        ),
    }
    publish_all(tables, folder)
    return scores


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 365
) -> DataFrame:
    """Estimate customer lifetime value: each buyer's probability of being active, expected visits and expected spend.

    The result is published as ``lifetime_values``, and the fitted parameters as ``buying_model``. If no model
    can be fitted from the purchase log, ``buying_model`` is empty and the estimates are null.
    """
    folder = resolve_output_folder(spark, output_dir)
    with stored(
        lifetime.build_purchase_histories(_read_purchases(spark, data_dir))
    ) as histories:
        model = lifetime.fit_beta_geo_model(histories)
        schema = ", ".join(f"{name} double" for name in lifetime.PARAMETERS)
        publish(
            create_local_df(spark, [model] if model else [], schema),
            folder,
            "buying_model",
        )
        return publish(
            lifetime.predict_lifetime_values(histories, model, days),
            folder,
            "lifetime_values",
        )


def monthly_churn_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, active, lapsed (inactive for 90 days) and reactivated customers per month."""
    return purchases.compute_monthly_customer_flow(_read_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each first-purchase-month cohort in every subsequent month."""
    return purchases.compute_cohort_retention(_read_purchases(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for members and non-members, measuring time to the first 90-day lapse."""
    return purchases.compute_survival_curves(
        _read_purchases(spark, data_dir), read_customers(spark, data_dir)
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue weighted by buyer churn risk, per year and category, to prioritise retention efforts."""
    returns = read_input(spark, data_dir, "return_log")
    return purchases.compute_risk_weighted_revenue(
        _read_purchases(spark, data_dir), returns, read_customers(spark, data_dir)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and per three-month window, by category and overall."""
    return purchases.estimate_distinct_buyers(_read_purchases(spark, data_dir))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "purchase_log")
