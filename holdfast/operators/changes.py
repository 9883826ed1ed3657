"""Apply the change data capture (CDC) feed to the customer table.

An update either upserts a customer's full record or deletes it. The latest ``changed_at`` takes
precedence, with ties broken by the highest ``update_id``; arrival order is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.columns import flag
from holdfast.operators.ordering import SLICE_COL, with_running_max, with_range_slices
from holdfast.operators.skew import find_hot_keys, null_safe_isin
from holdfast.sources.schemas import CUSTOMER_COLUMNS, KEY

RECORD_COLUMNS = tuple(name for name in CUSTOMER_COLUMNS if name != KEY)


def get_latest_updates(
    updates: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    per: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return the latest update for each customer from a batch or streaming DataFrame.

    Partial aggregation reduces duplicates and hot keys before the shuffle.
    """
    latest = F.max_by(
        F.struct(*columns, "update_id", "is_deleted"),
        F.struct("changed_at", "update_id"),
    )
    return (
        updates.where(F.col(KEY).isNotNull())
        .groupBy(*per)
        .agg(latest.alias("latest"))
        .select(*per, "latest.*")
    )


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the customer table with upserts and deletes applied."""
    latest_updates = get_latest_updates(updates)
    unchanged = customers.join(latest_updates, KEY, "left_anti")
    return unchanged.select(*CUSTOMER_COLUMNS).union(
        latest_updates.where(~F.col("is_deleted")).select(*CUSTOMER_COLUMNS)
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the changed customers with their ``change_kind`` and the columns of ``new_df`` (null for deletes)."""
    before = old_df.select(KEY, F.struct(*RECORD_COLUMNS).alias("_before"))
    after = new_df.withColumn("_after", F.struct(*RECORD_COLUMNS))
    change_kind = (
        F.when(F.col("_before").isNull(), "insert")
        .when(F.col("_after").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, KEY, "full")
        .where(~F.col("_before").eqNullSafe(F.col("_after")))
        .select(
            KEY,
            change_kind.alias("change_kind"),
            *(name for name in new_df.columns if name != KEY)
        )
    )


def history(
    customers: DataFrame, updates: DataFrame, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Build an SCD Type 2 history: numbered versions, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The stored record is the first version and has a null ``valid_from``; a delete closes a version without
    opening a new one. Changes for ``hot_keys`` (detected if not given) are spread across tasks to avoid skew.
    """
    changes = get_latest_updates(updates, per=(KEY, "changed_at")).select(
        *CUSTOMER_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        flag(~F.col("is_deleted")).alias("is_version")
    )
    events = changes.unionByName(
        customers.withColumn("is_version", F.lit(1)), allowMissingColumns=True
    )
    hot_keys = (
        find_hot_keys(updates.where(F.col(KEY).isNotNull()), KEY)
        if hot_keys is None
        else hot_keys
    )
    versions = _sequence_versions(events.where(~null_safe_isin(KEY, hot_keys)), KEY)
    if hot_keys:
        versions = versions.unionByName(
            _sequence_versions_in_slices(events.where(null_safe_isin(KEY, hot_keys)))
        )
    return versions.where("is_version = 1").select(
        KEY, "version_no", "valid_from", "valid_to", *RECORD_COLUMNS
    )


def point_in_time_join(
    df: DataFrame,
    time_col: str,
    customers: DataFrame,
    updates: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    hot_keys: Sequence[str | None] | None = None,
) -> DataFrame:
    """Return each distinct row of ``df`` with a ``known`` struct holding its customer's record as of ``time_col``.

    An update is visible from the later of ``changed_at`` and ``received_at``. ``known`` holds the ``changed_at``,
    ``update_id``, ``is_deleted`` and ``columns`` of the latest visible update. The stored record is treated as
    older than any update and has no timestamp or ID. If neither exists, ``known`` is null.

    Versions and rows are unioned and sorted into one timeline per customer, which avoids a range join.
    Timelines for ``hot_keys`` (detected if not given) are spread across tasks to avoid skew.
    """
    base_records = customers.withColumn("is_deleted", F.lit(False))
    versions = updates.unionByName(base_records, allowMissingColumns=True).where(
        F.col(KEY).isNotNull()
    )
    version_struct = F.struct("changed_at", "update_id", "is_deleted", *columns).alias(
        "known"
    )
    events = versions.select(
        KEY, F.greatest("changed_at", "received_at").alias("at"), version_struct
    ).unionByName(
        df.select(KEY, F.col(time_col).alias("at"), F.struct("*").alias("row")),
        allowMissingColumns=True,
    )
    # Versions have a null ``row``, so they sort before input rows with the same timestamp.
    order_cols = ["at", "row"]
    hot_keys = find_hot_keys(events, KEY) if hot_keys is None else hot_keys
    running_window = (
        Window.partitionBy(KEY)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    non_skewed_events = (
        events.where(~null_safe_isin(KEY, hot_keys)).repartition(KEY).distinct()
    )
    timelines = non_skewed_events.withColumn(
        "known", F.max("known").over(running_window)
    )
    if hot_keys:
        timelines = timelines.union(
            with_running_max(
                events.where(null_safe_isin(KEY, hot_keys)).distinct(),
                [KEY],
                order_cols,
                "known",
            )
        )
    return timelines.where(F.col("row").isNotNull()).select("row.*", "known")


def _sequence_versions(events: DataFrame, *partition_cols: str) -> DataFrame:
    time_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumns(
        {
            "valid_to": F.lead("valid_from").over(time_window),
            "version_no": F.sum("is_version").over(running_window),
        }
    )


def _sequence_versions_in_slices(events: DataFrame) -> DataFrame:
    """Sequence each range slice independently, then adjust ``version_no`` and ``valid_to`` across slice boundaries."""
    sliced_events = checkpoint(with_range_slices(events, [KEY], ["valid_from"]))
    slice_window = Window.partitionBy(KEY).orderBy(SLICE_COL)
    boundaries = (
        sliced_events.groupBy(KEY, SLICE_COL)
        .agg(F.min("valid_from").alias("start"), F.sum("is_version").alias("size"))
        .select(
            KEY,
            SLICE_COL,
            F.lead("start").over(slice_window).alias("next_start"),
            (F.sum("size").over(slice_window) - F.col("size")).alias("earlier"),
        )
    )
    return (
        _sequence_versions(sliced_events, KEY, SLICE_COL)
        .join(boundaries, [KEY, SLICE_COL])
        .withColumn("valid_to", F.coalesce("valid_to", "next_start"))
        .withColumn("version_no", F.col("version_no") + F.col("earlier"))
        .drop(SLICE_COL, "next_start", "earlier")
    )
