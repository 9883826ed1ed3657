"""Ranks and running totals within groups of any size.

A window partitioned by model or category sends each group through a single task. These operators
instead range-partition the rows into similarly sized slices along the sort order. Each slice is
processed independently, and only one summary row per group and slice enters a group-wide window.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small, checkpoint
from holdfast.functions.columns import ColumnOrName, as_double, flag

SLICE_COL = "_slice"
GROUP_COL = "_group"
BAND_COL = "_band"
ON_BOUNDARY_COL = "_on_cut"
TASK_COL = "_task"


def with_range_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``SLICE_COL``, a range partition ID that is non-decreasing along ``order_by`` within a group.

    By default Spark chooses the number of slices. Range boundaries are sampled, so checkpoint the
    result before reading it more than once. Rows that tie on every sort column share a slice:
    aggregate ties first, or end ``order_by`` with a unique key.
    """
    partitioned_df = (
        df.repartitionByRange(n_slices, *group_by, *order_by)
        if n_slices
        else df.repartitionByRange(*group_by, *order_by)
    )
    return partitioned_df.withColumn(SLICE_COL, F.spark_partition_id())


def with_range_bands(
    df: DataFrame, column: str, key: str, n_tasks: int, like: DataFrame | None = None
) -> DataFrame:
    """Add ``BAND_COL``, non-decreasing in a numeric column, and ``TASK_COL``, the task that should rank the row in its band.

    Unlike a slice, a band depends only on the value, so assigning it needs no shuffle. The boundaries are quantiles
    of ``df``, or of ``like`` if given. Each boundary value gets its own band, whose rows are flagged with
    ``ON_BOUNDARY_COL``. These rows all tie and need no ranking, so they are distributed across tasks by a hash of
    ``key``, which prevents skew from frequent values. Every other band is assigned to a single task.
    """
    probabilities = [task_id / n_tasks for task_id in range(n_tasks)]
    quantiles = (df if like is None else like).approxQuantile(
        column, probabilities, 0.1 / n_tasks
    )
    # Adding zero normalises -0.0 to 0.0, which Bucketizer treats as distinct. It also needs at least one boundary.
    boundaries = sorted(
        {quantile + 0.0 for quantile in quantiles if math.isfinite(quantile)}
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_value",
        outputCol=BAND_COL,
        handleInvalid="keep",
    )
    bucket = F.col(BAND_COL).cast("int")
    on_boundary = F.col("_value").isin(boundaries)
    task_id = F.pmod(F.when(on_boundary, F.hash(key)).otherwise(bucket), n_tasks)
    return (
        bucketizer.transform(df.withColumn("_value", as_double(column) + 0.0))
        .withColumns(
            {
                BAND_COL: 2 * bucket - flag(on_boundary),
                ON_BOUNDARY_COL: on_boundary,
                TASK_COL: task_id,
            }
        )
        .drop("_value")
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[str],
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``cum_<value>``, the cumulative sum including the current row, and ``all_<value>``, the group total.

    If ``n_slices`` is set, each slice runs in its own task, so the caller controls the number of rows per task.
    """
    sliced_df = checkpoint(
        _with_group_key(with_range_slices(df, group_by, order_by, n_slices), group_by)
    )
    slice_window = Window.partitionBy(GROUP_COL, SLICE_COL)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    slice_sums = sliced_df.groupBy(GROUP_COL, SLICE_COL).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = _with_slice_offsets(slice_sums, values)
    if n_slices:
        joined_df = sliced_df.join(
            broadcast_if_small(offsets), [GROUP_COL, SLICE_COL]
        ).repartitionById(n_slices, SLICE_COL)
    else:
        joined_df = sliced_df.join(offsets, [GROUP_COL, SLICE_COL])
    cumulative_sums = {
        f"cum_{name}": F.col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in values
    }
    return joined_df.withColumns(cumulative_sums).select(
        *df.columns, *cumulative_sums, *(f"all_{name}" for name in values)
    )


def with_running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
) -> DataFrame:
    """Replace ``value_col`` with its running maximum per group, including the current row and ignoring nulls."""
    sliced_df = checkpoint(
        _with_group_key(with_range_slices(df, group_by, order_by), group_by)
    )
    running_window = (
        Window.partitionBy(GROUP_COL, SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(GROUP_COL)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_maxima = sliced_df.groupBy(GROUP_COL, SLICE_COL).agg(
        F.max(value_col).alias("_before")
    )
    preceding_maxima = broadcast_if_small(
        slice_maxima.withColumn("_before", F.max("_before").over(preceding_window))
    )
    joined_df = sliced_df.join(preceding_maxima, [GROUP_COL, SLICE_COL])
    return joined_df.withColumn(
        value_col, F.greatest("_before", F.max(value_col).over(running_window))
    ).select(*df.columns)


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fixed_groups: bool = False,
) -> DataFrame:
    """Add ``place``, the 1-based row number within the group, and ``group_size``.

    Set ``fixed_groups`` when the number of groups is small regardless of the data. There is then about
    one offset per slice, so the offsets are broadcast without a size check.
    """
    sorted_df = with_range_slices(df, group_by, order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    sliced_df = checkpoint(
        _with_group_key(sorted_df, group_by).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    slice_sizes = sliced_df.groupBy(GROUP_COL, SLICE_COL).agg(
        F.count("*").alias("rows"), F.min("_row").alias("_first_row")
    )
    offsets = _with_slice_offsets(slice_sizes, ["rows"])
    joined_df = sliced_df.join(
        F.broadcast(offsets) if fixed_groups else broadcast_if_small(offsets),
        [GROUP_COL, SLICE_COL],
    )
    row_number = F.col("_before_rows") + F.col("_row") - F.col("_first_row") + 1
    return joined_df.select(
        *df.columns, row_number.alias("place"), F.col("all_rows").alias("group_size")
    )


def _with_group_key(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add a null-safe join key. Structs with null fields compare equal, so null groups are preserved."""
    return df.withColumn(GROUP_COL, F.struct(*group_by) if group_by else F.lit(0))


def _with_slice_offsets(slice_sums: DataFrame, values: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(GROUP_COL).orderBy(SLICE_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_sums.withColumns(
        {
            f"_before_{name}": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in values
        }
        | {f"all_{name}": F.sum(name).over(unbounded_window) for name in values}
    ).drop(*values)
