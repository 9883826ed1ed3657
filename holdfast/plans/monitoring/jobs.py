"""Jobs that evaluate model performance from the score log and measure feature drift in scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import utc_month
from holdfast.operators import calibration, drift, evaluation, uncertainty
from holdfast.operators.evaluation import MODEL_COL, is_evaluable, deduplicate_score_log
from holdfast.operators.skew import find_hot_keys, skewed_lookup_join
from holdfast.sources.inputs import read_customers, read_input
from holdfast.sources.schemas import KEY, LABEL, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

CUSTOMER_DIMENSIONS = ("category", "device", "gender", "is_member")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC."""
    return evaluation.compute_roc_auc(
        _read_score_log(spark, data_dir, "score"), [MODEL_COL]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and weighted F1."""
    return evaluation.compute_confusion_metrics(
        _read_score_log(spark, data_dir, "prediction"), [MODEL_COL]
    )


def model_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC-AUC, accuracy and weighted F1 in long format for charts, one row per model and metric."""
    return evaluation.unpivot_metrics(
        evaluation.compute_model_metrics(
            _read_score_log(spark, data_dir, "score", "prediction"), [MODEL_COL]
        )
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest ROC-AUC, breaking ties by earliest ``scored_at``."""
    first_use_df = (
        read_input(spark, data_dir, "score_log")
        .groupBy(MODEL_COL)
        .agg(F.min("scored_at").alias("in_use_since"))
    )
    auc_df = evaluation.compute_roc_auc(
        _read_evaluable_scores(spark, data_dir), [MODEL_COL]
    ).join(first_use_df, MODEL_COL)
    best_df = evaluation.select_best_model(auc_df, "in_use_since", MODEL_COL)
    return best_df.select(
        MODEL_COL, "auc", (F.col("n_churned") + F.col("n_retained")).alias("n_rows")
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, with the best threshold for detecting churn."""
    return evaluation.compute_roc_curves(_read_evaluable_scores(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains: the churners captured in its top 10% of scores, top 20% and so on."""
    return evaluation.compute_decile_gains(_read_evaluable_scores(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed churn rate per score bin."""
    return calibration.reliability_curve(_read_evaluable_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from scores to calibrated churn probabilities for each model."""
    return calibration.isotonic_calibration(_read_evaluable_scores(spark, data_dir))


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per customer segment and month, to find where it underperforms."""
    enriched_df = skewed_lookup_join(
        _read_evaluable_scores(spark, data_dir, KEY, "scored_at", "prediction"),
        read_customers(spark, data_dir).select(KEY, *CUSTOMER_DIMENSIONS),
        KEY,
        find_hot_keys(read_input(spark, data_dir, "score_log"), KEY),
    )
    month = F.substring(utc_month("scored_at").cast("string"), 1, len("yyyy-MM"))
    return evaluation.compute_segment_metrics(
        enriched_df,
        {name: F.col(name) for name in CUSTOMER_DIMENSIONS} | {"month": month},
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximation of each model's monthly and year-to-date ROC-AUC."""
    return evaluation.estimate_monthly_auc(
        _read_evaluable_scores(spark, data_dir, "scored_at"), utc_month("scored_at")
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise DeLong tests for ROC-AUC differences, on the cases that both models scored."""
    return uncertainty.run_delong_tests(
        read_input(spark, data_dir, "score_log").where(is_evaluable())
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's ROC-AUC, accuracy and weighted F1."""
    return uncertainty.compute_bootstrap_intervals(
        _read_evaluable_scores(spark, data_dir, "prediction")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's population stability index (PSI) between the customer table and scoring requests."""
    requests = read_input(spark, data_dir, "scoring_requests")
    deduplicated_df = requests.select(
        "request_id", *NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES
    ).distinct()
    return drift.compute_psi(read_customers(spark, data_dir), deduplicated_df)


def _read_score_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_score_log(
        read_input(spark, data_dir, "score_log"), LABEL, *columns
    )


def _read_evaluable_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return _read_score_log(spark, data_dir, "score", *columns).where(is_evaluable())
