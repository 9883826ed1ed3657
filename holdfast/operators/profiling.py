"""Data profiling: schema, summary statistics and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double, is_binary
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import LABEL

# The six customer measures included in summary statistics by default.
MAIN_MEASURES = (
    "age",
    "purchase_amount",
    "quantity",
    "rating",
    "review_length",
    "total_past_purchases",
)
QUANTILE_MEASURES = (*MAIN_MEASURES, "days_since_last_purchase", "returns")
PERCENTILES = (1, 25, 50, 75, 99)
# KLL sketches of this size have a typical rank error of about 1/7,000.
SKETCH_SIZE = 8_192
SKETCH_MERGE_TASKS = 256


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position and data type, plus the table's row and column counts."""
    columns = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
        )
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    row_count_df = rows.agg(F.count("*").alias("n_rows"))
    return row_count_df.select(
        F.inline(F.array(*columns)), "n_rows", F.lit(len(columns)).alias("n_columns")
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the ``describe_schema`` output plus each column's null count and exact distinct count, in one scan."""
    value_structs = [
        _to_value_struct(position, name, dtype)
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    value_counts = (
        rows.select(F.inline(F.array(*value_structs)))
        .groupBy("position", "number", "text")
        .count()
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
    )
    schema_df = create_local_df(
        rows.sparkSession,
        [
            (position, name, dtype, len(value_structs))
            for position, (name, dtype) in enumerate(rows.dtypes, start=1)
        ],
        "position int, column_name string, data_type string, n_columns int",
    )
    return (
        schema_df.join(column_stats, "position", "left")
        .fillna(0)
        .select(
            "position",
            "column_name",
            "data_type",
            "n_rows",
            "n_columns",
            "n_null",
            "n_distinct",
        )
    )


def describe(rows: DataFrame, measures: Sequence[str] = MAIN_MEASURES) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min and max as numeric columns."""
    statistics = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
            as_double(F.min(name)).alias("min_value"),
            as_double(F.max(name)).alias("max_value"),
        )
        for name in measures
    ]
    return rows.agg(F.array(*statistics).alias("measures")).select(F.inline("measures"))


def estimate_quantiles_by_label(
    rows: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure for churned and retained rows using KLL sketches.

    Sketches are merged in two stages so that no single task receives a sketch from every input split.
    """
    sketches = (
        rows.where(is_binary(LABEL))
        .groupBy(LABEL, (F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("lane"))
        .agg(F.array(*(_build_sketch(name) for name in measures)).alias("measures"))
        .select(LABEL, F.inline("measures"))
        .where("n_values > 0")
        .groupBy(LABEL, "measure")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return sketches.select(
        "*", F.posexplode(estimates).alias("place", "estimate")
    ).select(
        LABEL,
        "measure",
        F.get(F.lit(list(percentiles)), "place").alias("percentile"),
        "n_values",
        "estimate",
    )


def _build_sketch(measure: str) -> Column:
    sketch = F.kll_sketch_agg_double(as_double(measure), SKETCH_SIZE)
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count(measure).alias("n_values"),
        sketch.alias("sketch"),
    )


def _to_value_struct(position: int, name: str, dtype: str) -> Column:
    """Wrap a value in a struct with the same schema for all columns. Numbers avoid an expensive cast to string."""
    value = F.unix_date(name) if dtype == "date" else F.col(name)
    is_numeric = dtype in ("tinyint", "smallint", "int", "float", "double", "date")
    return F.struct(
        F.lit(position).alias("position"),
        (value if is_numeric else F.lit(None)).cast("double").alias("number"),
        (F.lit(None) if is_numeric else value).cast("string").alias("text"),
    )
