"""Uncertainty estimates for model metrics: paired DeLong tests and bootstrap confidence intervals."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small, checkpoint
from holdfast.functions import metrics
from holdfast.functions.columns import as_double, is_binary
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators.evaluation import (
    CLASS_COUNT_COLUMNS,
    MODEL_COL,
    class_indicators,
    unpivot_metrics,
    count_classes_by_score,
    with_confusion_metrics,
)
from holdfast.operators.ordering import (
    BAND_COL,
    ON_BOUNDARY_COL,
    TASK_COL,
    with_range_bands,
    running_totals,
)
from holdfast.sources.schemas import KEY, LABEL

MODEL_PAIR_COLUMNS = ("model_a", "model_b")
# Number of bootstrap score bands per unit of log-odds of a score's percentile rank within a class.
BANDS_PER_LOG_ODDS = 16
SCORES_PER_TASK = 250_000


def run_delong_tests(
    labelled_scores: DataFrame, scores_per_task: int = SCORES_PER_TASK
) -> DataFrame:
    """For each model pair, compute both ROC-AUCs on their shared cases and the standard error of the difference.

    Implements DeLong, DeLong and Clarke-Pearson (1988), with placement values derived from ranks
    rather than pairwise comparisons. A case is a (customer, scoring time, label) tuple; each model's latest
    score for it is used. Pairs that share fewer than two cases of either class are excluded.

    Stages that sort or group individual scores use one task per ``scores_per_task`` scores, so per-task
    memory does not grow with the size of the score log.
    """

    def compute_task_count(df: DataFrame) -> int:
        return max(
            math.ceil(df.count() / scores_per_task),
            df.sparkSession.sparkContext.defaultParallelism,
        )

    paired_cases = _build_paired_cases(
        labelled_scores, compute_task_count(labelled_scores)
    )
    n_tasks = compute_task_count(paired_cases)
    placements = _with_placements(paired_cases, n_tasks).repartition(n_tasks, "case_id")
    cases = placements.groupBy(*MODEL_PAIR_COLUMNS, "case_id", LABEL).agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("placement"))).alias(name)
            for side, name in enumerate("ab")
        )
    )
    is_churned = F.col(LABEL) == 1
    is_retained = F.col(LABEL) == 0

    def variance_of_mean(in_class: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(in_class, F.col("a") - F.col("b"))), F.count_if(in_class)
        )

    pair_stats = cases.groupBy(*MODEL_PAIR_COLUMNS).agg(
        F.count_if(is_churned).alias("n_churned"),
        F.count_if(is_retained).alias("n_retained"),
        *(F.avg(F.when(is_churned, F.col(name))).alias(f"auc_{name}") for name in "ab"),
        F.sqrt(variance_of_mean(is_churned) + variance_of_mean(is_retained)).alias(
            "std_error"
        ),
    )
    return pair_stats.where(F.least(*CLASS_COUNT_COLUMNS) >= 2)


def _build_paired_cases(labelled_scores: DataFrame, n_tasks: int) -> DataFrame:
    """Return two rows, one per ``side``, for each case and each pair of models that scored it.

    Each case is deduplicated to one score per model before pairing, so the work per case is
    bounded by the number of models, regardless of how many rows the customer has.
    """
    case_key = [KEY, "scored_at", LABEL]
    cases = checkpoint(
        labelled_scores.where(F.col(KEY).isNotNull())
        .repartition(n_tasks, *case_key)
        .groupBy(*case_key, MODEL_COL)
        .agg(
            F.max("score_id").alias("score_id"),
            F.max_by("score", "score_id").alias("score"),
        )
        .groupBy(*case_key)
        .agg(
            F.min("score_id").alias("case_id"),
            F.sort_array(F.collect_list(F.struct(MODEL_COL, "score"))).alias("said"),
        )
        .where(F.size("said") > 1)
        .select("case_id", LABEL, "said")
    )
    return (
        cases.select("*", F.posexplode("said").alias("place", "a"))
        .withColumn("b", F.explode(F.slice("said", F.col("place") + 2, F.size("said"))))
        .select(
            *(
                F.col(f"{side}.{MODEL_COL}").alias(name)
                for side, name in zip("ab", MODEL_PAIR_COLUMNS)
            ),
            "case_id",
            LABEL,
            F.posexplode(F.array("a.score", "b.score")).alias("side", "score"),
        )
    )


def _with_placements(cases: DataFrame, n_tasks: int) -> DataFrame:
    """Add each case's ``placement``: the fraction of the opposite class that it is correctly ranked against.

    The number of rows below a case (ties count as half) is the total of the lower score bands plus an offset
    within its own band. Only the per-band counts therefore need running totals, and each case is shuffled once,
    to rank it within its band. A case on a band boundary ties with its whole band and skips that shuffle, so a
    constant score does not cause partition skew.
    """
    group_cols = [*MODEL_PAIR_COLUMNS, "side"]
    banded = with_range_bands(cases, "score", "case_id", n_tasks)
    band_counts = count_classes_by_score(
        banded.withColumn("score", F.col(BAND_COL)), group_cols
    ).withColumnRenamed("score", BAND_COL)
    # A struct join key compares its fields null-safely, so cases with a null model name are not dropped.
    join_key = F.struct(*group_cols, BAND_COL)
    band_totals = (
        running_totals(
            band_counts, group_cols, [BAND_COL], CLASS_COUNT_COLUMNS, n_tasks
        )
        .withColumn("band", join_key)
        .drop(*group_cols, BAND_COL)
    )

    cumulative_window = Window.partitionBy(*group_cols, TASK_COL, BAND_COL).orderBy(
        "score"
    )
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    within_band_counts = {
        f"below_{name}": F.sum(indicator).over(cumulative_window)
        - F.sum(indicator).over(ties_window) / 2
        for name, indicator in class_indicators().items()
    }
    is_on_boundary = F.col(ON_BOUNDARY_COL).eqNullSafe(True)
    ranked = (
        banded.where(~is_on_boundary)
        .repartitionById(n_tasks, TASK_COL)
        .withColumns(within_band_counts)
        .unionByName(banded.where(is_on_boundary), allowMissingColumns=True)
        .withColumn("band", join_key)
        .join(broadcast_if_small(band_totals), "band")
    )

    def count_below(count_col: str) -> Column:
        return (
            F.col(f"cum_{count_col}")
            - F.col(count_col)
            + F.coalesce(f"below_{count_col}", F.col(count_col) / 2)
        )

    retained_below = F.try_divide(count_below("n_retained"), "all_n_retained")
    churned_above = F.try_divide(
        F.col("all_n_churned") - count_below("n_churned"), "all_n_churned"
    )
    placement = F.when(F.col(LABEL) == 1, retained_below).otherwise(churned_above)
    return ranked.select(*group_cols, "case_id", LABEL, placement.alias("placement"))


def compute_bootstrap_intervals(
    labelled_scores: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1_000,
    min_class_rows: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each model's exact ROC-AUC, accuracy and weighted F1, with percentile bootstrap intervals.

    Resampling rows only changes the count in each (score band, label, prediction) cell. Spark therefore
    aggregates each model to fewer than 2,000 bands, and those counts are resampled instead of the rows.
    """
    bands = _aggregate_score_bands(
        labelled_scores.where(is_binary("prediction")), min_class_rows
    )
    confusion_cols = list(metrics.CONFUSION_CELLS)

    def bootstrap_model(model_bands: pd.DataFrame) -> pd.DataFrame:
        """Return one model's confusion counts and AUC per resample. Resample 0 is the observed data."""
        model_bands = model_bands.sort_values("band")
        churned = (model_bands["tp"] + model_bands["fn"]).to_numpy()
        retained = (model_bands["fp"] + model_bands["tn"]).to_numpy()
        rng = np.random.default_rng(seed)

        def with_resamples(counts: np.ndarray) -> np.ndarray:
            return np.vstack(
                [
                    counts,
                    rng.multinomial(counts.sum(), counts / counts.sum(), n_resamples),
                ]
            )

        # Within a band, resampled pairs are assumed to be concordant at the observed rate.
        band_concordance = model_bands["own_pairs"].to_numpy() / np.maximum(
            churned.astype(float) * retained, 1
        )
        positive, negative = np.hsplit(
            with_resamples(np.concatenate([churned, retained])).astype(float), 2
        )
        concordant_pairs = (
            positive * (negative.cumsum(axis=1) - negative * (1 - band_concordance))
        ).sum(axis=1)
        return pd.DataFrame(
            with_resamples(model_bands[confusion_cols].sum().to_numpy()),
            columns=confusion_cols,
        ).assign(
            model_name=model_bands["model_name"].iloc[0],
            resample=np.arange(n_resamples + 1),
            auc=concordant_pairs / (positive.sum(axis=1) * negative.sum(axis=1)),
        )

    schema = f"{MODEL_COL} string, resample bigint, auc double, " + ", ".join(
        f"{name} bigint" for name in confusion_cols
    )
    resample_metrics = with_confusion_metrics(
        bands.groupBy(MODEL_COL).applyInPandas(bootstrap_model, schema)
    )
    metric_values = unpivot_metrics(
        resample_metrics.withColumn("size", metrics.prediction_count()),
        "size",
        "size",
        keep=["resample"],
    )
    resampled_value = F.when(F.col("resample") > 0, F.col("metric_value"))
    return metric_values.groupBy(MODEL_COL, "metric", "n_rows").agg(
        F.max(F.when(F.col("resample") == 0, F.col("metric_value"))).alias(
            "metric_value"
        ),
        F.percentile(resampled_value, (1 - confidence) / 2).alias("lower_bound"),
        F.percentile(resampled_value, (1 + confidence) / 2).alias("upper_bound"),
    )


def _aggregate_score_bands(
    labelled_scores: DataFrame, min_class_rows: int
) -> DataFrame:
    """Aggregate confusion counts and within-band concordant pairs for each band of adjacent scores.

    Bands are evenly spaced in the log-odds of both classes' ranks. They narrow to single rows in the
    tails, where a few misranked rows determine the interval of a near-perfect model.
    """
    score_counts = count_classes_by_score(
        labelled_scores, [MODEL_COL], metrics.confusion_flags()
    )
    cumulative_counts = running_totals(
        score_counts, [MODEL_COL], ["score"], CLASS_COUNT_COLUMNS
    )

    def log_odds_of_rank(count_col: str) -> Column:
        n_below = F.col(f"cum_{count_col}") - F.col(count_col) / 2
        return F.ln((n_below + 0.5) / (F.col(f"all_{count_col}") - n_below + 0.5))

    band = F.floor(
        (log_odds_of_rank("n_churned") + log_odds_of_rank("n_retained"))
        * BANDS_PER_LOG_ODDS
    )
    concordant_pairs = F.col("n_churned") * (
        F.col("cum_n_retained") - F.col("n_retained") / 2
    )
    bands = (
        cumulative_counts.where(
            F.least("all_n_churned", "all_n_retained") >= min_class_rows
        )
        .withColumn("pairs", concordant_pairs)
        .groupBy(MODEL_COL, band.alias("band"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*CLASS_COUNT_COLUMNS, *metrics.CONFUSION_CELLS, "pairs")
            )
        )
    )
    retained_in_lower_bands = F.sum("n_retained").over(
        Window.partitionBy(MODEL_COL).orderBy("band")
    ) - F.col("n_retained")
    return bands.withColumn(
        "own_pairs", F.col("pairs") - as_double("n_churned") * retained_in_lower_bands
    )
