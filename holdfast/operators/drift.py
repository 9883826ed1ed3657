"""Measure data drift between a model's training data and the records being scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.columns import as_double, floor_div
from holdfast.operators.ordering import running_totals
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

COUNT_COLUMNS = ("n_base", "n_current")
# Added to each bin's baseline and current counts to keep the logarithm finite for empty bins.
SMOOTHING = 0.5


def compute_psi(
    baseline: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_ATTRIBUTES,
    categorical_cols: Sequence[str] = TEXT_ATTRIBUTES,
    n_quantiles: int = 10,
) -> DataFrame:
    """Return the population stability index (PSI) and number of non-empty bins for each column.

    Numeric columns are binned at the baseline's exact quantiles. Each categorical value gets its own bin, as does null.
    """
    columns = [*numeric_cols, *categorical_cols]
    value_structs = [
        F.struct(
            F.lit(index).alias("slot"),
            as_double(name if name in numeric_cols else F.lit(None)).alias("number"),
            (
                F.col(name) if name in categorical_cols else F.lit(None).cast("string")
            ).alias("text"),
        )
        for index, name in enumerate(columns)
    ]
    combined = baseline.select(*columns, F.lit(True).alias("is_base")).union(
        current.select(*columns, F.lit(False))
    )
    value_counts = checkpoint(
        combined.select("is_base", F.inline(F.array(*value_structs)))
        .groupBy("slot", "number", "text")
        .agg(
            F.count_if("is_base").alias("n_base"),
            F.count_if(~F.col("is_base")).alias("n_current"),
        )
    )
    # Quantile k is below a value iff at least k / n_quantiles of the baseline is, so no bin edge lookup is needed.
    cumulative_counts = running_totals(
        value_counts.where(F.col("number").isNotNull()),
        ["slot"],
        ["number"],
        ["n_base"],
    )
    n_edges_below = floor_div(
        (F.col("cum_n_base") - F.col("n_base")) * n_quantiles,
        F.greatest("all_n_base", F.lit(1)),
    )
    numeric_bins = cumulative_counts.groupBy(
        "slot", F.least(n_edges_below, F.lit(n_quantiles - 1)).alias("bin")
    ).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    bins = numeric_bins.select("slot", *COUNT_COLUMNS).union(
        value_counts.where(F.col("number").isNull()).select("slot", *COUNT_COLUMNS)
    )

    # The baseline and current totals cancel out of the log term, so PSI only needs sums over the bins.
    expected, actual = (F.col(name) + SMOOTHING for name in COUNT_COLUMNS)
    log_ratio = F.ln(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    psi_by_column = bins.groupBy("slot").agg(
        F.count("*").alias("n_bins"), F.greatest(psi, F.lit(0.0)).alias("psi")
    )
    column_names = create_local_df(
        baseline.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return column_names.join(psi_by_column, "slot", "left").fillna(0).drop("slot")
