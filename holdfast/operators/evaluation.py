"""Compute exact evaluation metrics for any number of models at once.

Input rows have ``score``, ``prediction`` and ``churned`` columns. MLlib's evaluators run one job per
model and metric and bin the ROC curve; these functions cover all groups in one pass without binning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small, cached, get_shuffle_partitions
from holdfast.functions import metrics
from holdfast.functions.columns import as_double, decile, flag, floor_div, is_binary
from holdfast.functions.draws import uniform
from holdfast.operators.ordering import (
    BAND_COL,
    SLICE_COL,
    TASK_COL,
    with_range_bands,
    with_row_numbers,
    running_totals,
    with_range_slices,
)
from holdfast.operators.reports import stack_segments
from holdfast.sources.schemas import LABEL

MODEL_COL = "model_name"
CLASS_COUNT_COLUMNS = ("n_churned", "n_retained")
# Fraction of the score log sampled to choose band boundaries. Bands affect partitioning only, never results.
BAND_SAMPLE_FRACTION = 0.01
# When scores repeat this often per task, partial aggregation leaves few rows to shuffle, even across all segments.
COARSE_SCORE_ROWS = 100


def deduplicate_score_log(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``score_id``, with its model name and the given columns.

    Duplicates are identical in every column, so a hash aggregation over just the required columns removes them.
    """
    return score_log.select("score_id", MODEL_COL, *columns).distinct()


def is_evaluable() -> Column:
    """Return whether a row has both a score and a valid binary label."""
    return F.col("score").isNotNull() & is_binary(LABEL)


def class_indicators() -> dict[str, Column]:
    return {
        name: flag(is_evaluable() & (F.col(LABEL) == label))
        for name, label in zip(CLASS_COUNT_COLUMNS, (1, 0))
    }


def count_classes_by_score(
    scored: DataFrame,
    group_cols: Sequence[str],
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count evaluable churned and retained rows per group and distinct score, collapsing ties into one row."""
    aggregations = (
        F.sum(value).alias(name)
        for name, value in {**class_indicators(), **(extra_sums or {})}.items()
    )
    return scored.groupBy(*group_cols, "score").agg(*aggregations)


def compute_roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``n_churned``, ``n_retained``, the totals of ``extra_sums``, and ``auc`` for each group.

    AUC is the fraction of churned-retained pairs in which the churned row scores higher, with ties
    counting as half. It is null unless both classes are present. Pairs are counted within each score
    range slice and then across slices, so no single task has to hold an entire group.
    """
    sum_cols = [*CLASS_COUNT_COLUMNS, *(extra_sums or {})]

    def aggregate_pairs(
        df: DataFrame,
        partition_cols: Sequence[str],
        order_col: str,
        within_row_pairs: Column,
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        concordant_pairs = as_double("n_churned") * (
            F.sum("n_retained").over(running_window) - F.col("n_retained")
        )
        pair_counts = df.withColumn("pairs", within_row_pairs + concordant_pairs)
        return pair_counts.groupBy(*partition_cols).agg(
            *(F.sum(name).alias(name) for name in [*sum_cols, "pairs"])
        )

    total_pairs = as_double("n_churned") * F.col("n_retained")
    slices = aggregate_pairs(
        with_range_slices(
            count_classes_by_score(scored, group_cols, extra_sums),
            group_cols,
            ["score"],
        ),
        [*group_cols, SLICE_COL],
        "score",
        total_pairs / 2,
    )
    return aggregate_pairs(slices, group_cols, SLICE_COL, F.col("pairs")).select(
        *group_cols, *sum_cols, F.try_divide("pairs", total_pairs).alias("auc")
    )


def compute_confusion_metrics(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the confusion matrix counts, ``accuracy`` and weighted ``f1`` for each group."""
    return with_confusion_metrics(
        scored.groupBy(*group_cols).agg(*metrics.confusion_counts())
    )


def with_confusion_metrics(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"accuracy": metrics.accuracy(), "f1": metrics.weighted_f1()}
    )


def compute_model_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group metrics in one pass: ``auc`` over ``n_judged`` rows, ``accuracy`` and ``f1`` over ``n_predicted``."""
    return with_confusion_metrics(
        compute_roc_auc(scored, group_cols, metrics.confusion_flags())
    ).select(
        *group_cols,
        (F.col("n_churned") + F.col("n_retained")).alias("n_judged"),
        metrics.prediction_count().alias("n_predicted"),
        "auc",
        "accuracy",
        "f1",
    )


def unpivot_metrics(
    results: DataFrame,
    auc_count_col: str = "n_judged",
    prediction_count_col: str = "n_predicted",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per model and metric for charting, including the row count behind each metric."""
    metric_cols = {
        "AUC": ("auc", auc_count_col),
        "Accuracy": ("accuracy", prediction_count_col),
        "F1": ("f1", prediction_count_col),
    }
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(value_col).alias("metric_value"),
            F.col(count_col).alias("n_rows"),
        )
        for metric, (value_col, count_col) in metric_cols.items()
    ]
    return results.select(MODEL_COL, *keep, F.inline(F.array(*metric_structs)))


def select_best_model(results: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the row with the highest positive ``auc``, if any, breaking ties by ascending ``tie_breakers``."""
    return (
        results.where(F.col("auc") > 0).orderBy(F.desc("auc"), *tie_breakers).limit(1)
    )


def compute_roc_curves(evaluable: DataFrame) -> DataFrame:
    """Compute each model's ROC and precision-recall curves at every distinct score, flagging the best F1 threshold."""
    points = running_totals(
        count_classes_by_score(evaluable, [MODEL_COL]),
        [MODEL_COL],
        [F.desc("score")],
        CLASS_COUNT_COLUMNS,
    )
    tp = F.col("cum_n_churned")
    fp = F.col("cum_n_retained")
    curves = points.select(
        MODEL_COL,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "all_n_churned").alias("recall"),
        F.try_divide(fp, "all_n_retained").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("churn_precision"),
        (2 * tp / (tp + fp + F.col("all_n_churned"))).alias("churn_f1"),
    )
    best_thresholds = curves.groupBy(MODEL_COL).agg(
        F.max(F.struct("churn_f1", "threshold"))["threshold"].alias("best")
    )
    flagged = curves.join(broadcast_if_small(best_thresholds), MODEL_COL).withColumn(
        "is_best", F.col("threshold") == F.col("best")
    )
    return flagged.select(*curves.columns, "is_best")


def compute_decile_gains(evaluable: DataFrame) -> DataFrame:
    """Compute each model's churn count, lift and cumulative gain per decile of descending score, with ties broken by ``score_id``."""
    ranked = with_row_numbers(evaluable, [MODEL_COL], [F.desc("score"), "score_id"])
    deciles = ranked.groupBy(
        MODEL_COL, decile(F.col("place"), F.col("group_size")).alias("decile")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_churned"),
        F.min("score").alias("min_score"),
    )
    model_window = Window.partitionBy(MODEL_COL)
    total_churned = F.sum("n_churned").over(model_window)
    return deciles.select(
        "*",
        F.try_divide(
            F.col("n_churned") / F.col("n_rows"),
            total_churned / F.sum("n_rows").over(model_window),
        ).alias("lift"),
        F.try_divide(
            F.sum("n_churned").over(model_window.orderBy("decile")), total_churned
        ).alias("captured"),
    )


def compute_segment_metrics(
    evaluable: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute each model's churn rate, mean score, ROC-AUC and accuracy for every segment of each dimension.

    ROC-AUC over score bands treats every pair within a band as a tie. Adding the ``lead`` of the churned rows makes
    it exact: churned-churned pairs cancel out, leaving the within-band concordant pairs minus the discordant ones.
    """
    group_cols = [MODEL_COL, "dimension", "segment"]
    banded = _rank_within_segment_bands(evaluable, dimensions).withColumns(
        {"own_score": F.col("score"), "score": F.col(BAND_COL)}
    )
    extra_sums = {
        "score_sum": F.col("own_score"),
        "lead": F.col("lead") * class_indicators()["n_churned"],
    }
    n_rows = F.col("n_churned") + F.col("n_retained")
    auc_denominator = 2 * as_double("n_churned") * F.col("n_retained")
    auc_numerator = F.rint(F.col("auc") * auc_denominator) + F.col("lead")
    return compute_roc_auc(
        banded, group_cols, extra_sums | metrics.confusion_flags()
    ).select(
        *group_cols,
        n_rows.alias("n_rows"),
        (F.col("n_churned") / n_rows).alias("churn_rate"),
        (F.col("score_sum") / n_rows).alias("mean_score"),
        F.try_divide(auc_numerator, auc_denominator).alias("auc"),
        metrics.accuracy().alias("accuracy"),
    )


def _rank_within_segment_bands(
    evaluable: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Stack rows by segment and add ``BAND_COL`` and ``lead`` (lower- minus higher-scoring rows in the same segment and band).

    Each row is shuffled once, by band, and only then exploded per dimension; the task count scales by the same
    factor. For low-cardinality scores, each score is its own band and this shuffle is skipped.
    """
    n_partitions = get_shuffle_partitions(evaluable.sparkSession)
    n_tasks = n_partitions * len(dimensions)
    # Spark pushes this filter down to the score log scan, and eliminates a left join whose columns the distinct does not use.
    sample = (
        evaluable.where(uniform("score_id", "bands") < BAND_SAMPLE_FRACTION)
        .select("score_id", "score")
        .distinct()
    )
    with cached(sample):
        n_sampled, n_distinct_scores = sample.agg(
            F.count("*"), F.approx_count_distinct("score")
        ).first()
        if (
            n_sampled / BAND_SAMPLE_FRACTION / n_partitions
            > COARSE_SCORE_ROWS * n_distinct_scores
        ):
            return stack_segments(evaluable, dimensions).withColumns(
                {BAND_COL: F.col("score"), "lead": F.lit(0)}
            )
        banded = with_range_bands(evaluable, "score", "score_id", n_tasks, like=sample)

    segment_cols = {name: f"_segment_{i}" for i, name in enumerate(dimensions)}
    repartitioned = banded.withColumns(
        {segment_cols[name]: dimensions[name] for name in segment_cols}
    ).repartitionById(n_tasks, TASK_COL)
    stacked = stack_segments(
        repartitioned, {name: F.col(column) for name, column in segment_cols.items()}
    )
    running_window = Window.partitionBy(
        "segment", "dimension", MODEL_COL, TASK_COL, BAND_COL, is_evaluable()
    ).orderBy("score")
    band_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_below = F.rank().over(running_window) - 1
    n_above = F.count("*").over(band_window) - F.count("*").over(running_window)
    return stacked.withColumn("lead", n_below - n_above)


def estimate_monthly_auc(
    evaluable: DataFrame, month: Column, n_quantiles: int = 1_000
) -> DataFrame:
    """Estimate each model's monthly and year-to-date ROC-AUC, to within about 1.2 / ``n_quantiles``.

    Scores for each class and month are summarised by evenly spaced quantiles, using partial aggregation
    without a sort. The summaries can be pooled across months, and their ROC-AUC is the estimate.
    """
    # Build the array as a SQL string so that all the literals cost a single JVM call.
    percentages = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    summaries = evaluable.groupBy(MODEL_COL, month.alias("month"), LABEL).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("score", percentages, 10 * n_quantiles).alias("scores"),
    )
    pooled = (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), 12 - F.month("month")))
        )
        .withColumn("month_start", F.add_months("month", F.col("age")))
        .withColumn("score", F.explode("scores"))
    )
    period_filters = {"auc": F.col("age") == 0, "auc_to_date": F.lit(True)}
    score_weights = pooled.groupBy(MODEL_COL, "month_start", "score").agg(
        *(
            F.sum(flag(in_period & (F.col(LABEL) == label)) * F.col("n_rows")).alias(
                f"{period}_{label}"
            )
            for period, in_period in period_filters.items()
            for label in (0, 1)
        )
    )
    # Each window partition holds at most twelve months of quantile points.
    running_window = Window.partitionBy(MODEL_COL, "month_start").orderBy("score")
    pair_counts = score_weights.withColumns(
        {
            period: F.col(f"{period}_1")
            * (F.sum(f"{period}_0").over(running_window) - F.col(f"{period}_0") / 2)
            for period in period_filters
        }
    )
    estimates = pair_counts.groupBy(MODEL_COL, "month_start").agg(
        floor_div(F.sum("auc_0") + F.sum("auc_1"), F.lit(n_quantiles)).alias("n_rows"),
        *(
            F.try_divide(
                F.sum(period), as_double(F.sum(f"{period}_0")) * F.sum(f"{period}_1")
            ).alias(period)
            for period in period_filters
        ),
    )
    return estimates.where("n_rows > 0")
