"""Streaming jobs that score incoming requests and monitor the accuracy of logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import metrics
from holdfast.functions.columns import is_binary
from holdfast.functions.dates import utc_date
from holdfast.operators.evaluation import MODEL_COL
from holdfast.plans.scoring.jobs import load_stored_model
from holdfast.sources.files import resolve_output_folder
from holdfast.sources.inputs import read_stream_snapshot, stream_input
from holdfast.sources.schemas import KEY, LABEL
from holdfast.sources.table import Table
from holdfast.streaming.runner import (
    build_append_flow,
    deduplicate_stream,
    run,
    build_upsert_flow,
)

# Spark aligns windows to the Unix epoch, a Thursday. Offset by four days so that they start on Monday.
FOUR_WEEK_SLIDING_WINDOW = {
    "windowDuration": "28 days",
    "slideDuration": "7 days",
    "startTime": "4 days",
}


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Upsert the churn probability from each customer's latest request into ``current_scores``.

    The stored model is loaded when the job starts. Requests with a null customer key are appended to
    ``unidentified_requests``.
    """
    folder = resolve_output_folder(spark, output_dir)
    requests = stream_input(spark, data_dir, "scoring_requests")
    output_columns = ["request_id", "requested_at", "probability", "prediction"]
    requests_snapshot = read_stream_snapshot(spark, data_dir, "scoring_requests")
    scored_requests = load_stored_model(spark, data_dir, registry_dir).score(
        requests.where(F.col(KEY).isNotNull()), like=requests_snapshot
    )
    current_scores = (
        deduplicate_stream(scored_requests.select(KEY, *output_columns), "request_id")
        .groupBy(KEY)
        .agg(
            F.max_by(
                F.struct(*output_columns), F.struct("requested_at", "request_id")
            ).alias("latest"),
            F.count("*").alias("n_requests"),
            F.count_if(F.col("prediction") == 1).alias("n_flagged"),
        )
        .select(KEY, "latest.*", "n_requests", "n_flagged")
    )
    scores_table = Table(spark, f"{folder}/current_scores")
    unidentified_requests = deduplicate_stream(
        requests.where(F.col(KEY).isNull()), "request_id"
    )
    flows = {
        "scores": build_upsert_flow(current_scores, scores_table, [KEY]),
        "unidentified": build_append_flow(
            unidentified_requests, Table(spark, f"{folder}/unidentified_requests")
        ),
    }
    run(flows, folder, every)
    return scores_table.read()


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each model's accuracy and weighted F1 over sliding four-week windows into ``window_metrics``."""
    folder = resolve_output_folder(spark, output_dir)
    labelled_predictions = stream_input(spark, data_dir, "score_log").where(
        is_binary("prediction") & is_binary(LABEL)
    )
    window_metrics = (
        deduplicate_stream(
            labelled_predictions.select(
                "score_id", MODEL_COL, "scored_at", "prediction", LABEL
            ),
            "score_id",
        )
        .groupBy(MODEL_COL, F.window("scored_at", **FOUR_WEEK_SLIDING_WINDOW))
        .agg(*metrics.confusion_counts())
        .select(
            MODEL_COL,
            utc_date("window.start").alias("window_start"),
            metrics.prediction_count().alias("n_rows"),
            (F.col("tp") + F.col("fn")).alias("n_churned"),
            (F.col("tp") + F.col("fp")).alias("n_flagged"),
            metrics.accuracy().alias("accuracy"),
            metrics.weighted_f1().alias("f1"),
        )
    )
    metrics_table = Table(spark, f"{folder}/window_metrics")
    run(
        {
            "metrics": build_upsert_flow(
                window_metrics, metrics_table, [MODEL_COL, "window_start"]
            )
        },
        folder,
        every,
    )
    return metrics_table.read()
