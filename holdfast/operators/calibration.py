"""Probability calibration: reliability curves and isotonic regression."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small, checkpoint, get_shuffle_partitions
from holdfast.operators.evaluation import MODEL_COL
from holdfast.operators.ordering import SLICE_COL, with_range_slices
from holdfast.sources.schemas import LABEL

SCORES_PER_SLICE = 500_000


def reliability_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn in equal-width bins of [0, 1], with each model's expected calibration error."""
    score_bin = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    error = F.col("score") - F.col(LABEL)
    bin_stats = (
        predictions.where(F.col("score").between(0, 1))
        .groupBy(MODEL_COL, score_bin.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_score"),
            F.avg(LABEL).alias("churn_rate"),
            F.avg(error * error).alias("brier"),
        )
    )
    model_window = Window.partitionBy(MODEL_COL)
    weighted_error = F.abs(F.col("mean_score") - F.col("churn_rate")) * F.col("n_rows")
    return bin_stats.withColumn(
        "calibration_error",
        F.sum(weighted_error).over(model_window) / F.sum("n_rows").over(model_window),
    )


def isotonic_calibration(
    predictions: DataFrame, scores_per_slice: int = SCORES_PER_SLICE
) -> DataFrame:
    """Fit an isotonic regression of label on score per model, and return its value at every distinct score.

    Adjacent scores are pooled wherever the churn rate does not increase. The order of pooling does
    not affect the result, so each range slice is pooled independently and only the resulting pools
    are merged across a model's slices. Pools have distinct rates, which bounds their number: n rows
    produce at most about n^(2/3), and typically n^(1/3).
    """
    score_counts = checkpoint(
        predictions.groupBy(MODEL_COL, "score").agg(
            F.count("*").alias("n_rows"), F.sum(LABEL).alias("n_churned")
        )
    )
    n_slices = max(
        math.ceil(score_counts.count() / scores_per_slice),
        get_shuffle_partitions(score_counts.sparkSession),
    )
    counts_schema = "score double, n_rows bigint, n_churned bigint"
    pooled_scores = checkpoint(
        with_range_slices(score_counts, [MODEL_COL], ["score"], n_slices)
        .groupBy(MODEL_COL, SLICE_COL)
        .applyInPandas(
            _make_pav_function(),
            f"{MODEL_COL} string, {SLICE_COL} int, {counts_schema}, pool bigint, calibrated double",
        )
    )
    slice_pools = pooled_scores.groupBy(
        MODEL_COL, SLICE_COL, F.col("pool").alias("part")
    ).agg(
        F.min("score").alias("score"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_churned").alias("n_churned"),
    )
    merged_pools = slice_pools.groupBy(MODEL_COL).applyInPandas(
        _make_pav_function(),
        f"{MODEL_COL} string, {SLICE_COL} int, part bigint, {counts_schema}, pool bigint, calibrated double",
    )
    calibrated_rates = broadcast_if_small(
        merged_pools.select(
            MODEL_COL, SLICE_COL, F.col("part").alias("pool"), "calibrated"
        )
    )
    return (
        pooled_scores.drop("calibrated")
        .join(calibrated_rates, [MODEL_COL, SLICE_COL, "pool"])
        .select(*score_counts.columns, "calibrated")
    )


def _make_pav_function() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a single-pass pool adjacent violators (PAV) function, as a closure so executors need not import this package."""

    def pool_adjacent_violators(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score", ignore_index=True)
        stack = []
        for n_rows, n_churned in zip(pdf["n_rows"].tolist(), pdf["n_churned"].tolist()):
            n_scores = 1
            while stack and stack[-1][2] * n_rows >= n_churned * stack[-1][1]:
                prev_scores, prev_rows, prev_churned = stack.pop()
                n_scores = n_scores + prev_scores
                n_rows = n_rows + prev_rows
                n_churned = n_churned + prev_churned
            stack.append((n_scores, n_rows, n_churned))
        n_scores, n_rows, n_churned = np.array(stack).T
        pool_ids = np.repeat(np.arange(len(stack)), n_scores)
        return pdf.assign(pool=pool_ids, calibrated=(n_churned / n_rows)[pool_ids])

    return pool_adjacent_violators
