"""Exact Gini splits: the best split per numeric column, and a shallow decision tree built from such splits.

MLlib's trees only evaluate a few dozen binned thresholds per column. Rules that people read and act on
should use the optimal threshold, so here every distinct value is a candidate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double, all_not_null
from holdfast.operators.ordering import running_totals
from holdfast.operators.reports import churn_counts, filter_labelled
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import LABEL, NUMERIC_ATTRIBUTES

ROOT_NODE_ID = 1


class Node(NamedTuple):
    node_id: int
    n_rows: int
    n_churned: int
    split_column: str | None = None
    threshold: float | None = None


def compute_candidate_splits(
    df: DataFrame, columns: Sequence[str], node_id: Column
) -> DataFrame:
    """Return every candidate split per node and column, with the counts on each side and the Gini gain.

    ``slot`` is the column's index in ``columns``. Values less than or equal to ``threshold`` count as below.
    """
    feature_values = F.posexplode(
        F.array(*(as_double(name) for name in columns))
    ).alias("slot", "threshold")
    value_counts = (
        df.select(node_id.alias("node"), LABEL, feature_values)
        .where(F.col("threshold").isNotNull())
        .groupBy("node", "slot", "threshold")
        .agg(*churn_counts())
    )
    split_counts = running_totals(
        value_counts, ["node", "slot"], ["threshold"], ["total", "n_churned"]
    ).select(
        "node",
        "slot",
        "threshold",
        F.col("cum_total").alias("n_below"),
        (F.col("all_total") - F.col("cum_total")).alias("n_above"),
        F.col("cum_n_churned").alias("churned_below"),
        (F.col("all_n_churned") - F.col("cum_n_churned")).alias("churned_above"),
    )
    # The imbalance is an exact integer, so equally good splits tie exactly and uninformative ones have zero gain.
    n_below, n_above = (
        F.col(name).cast("decimal(18, 0)") for name in ("n_below", "n_above")
    )
    imbalance = as_double(
        n_above * F.col("churned_below") - n_below * F.col("churned_above")
    )
    n_rows = as_double(F.col("n_below") + F.col("n_above"))
    gain = imbalance * imbalance / as_double(n_below * n_above) * 2 / (n_rows * n_rows)
    return split_counts.where("n_above > 0").withColumn("gain", gain)


def find_best_splits(
    customers: DataFrame, columns: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Return the split with the highest Gini gain for each column, breaking ties by lowest threshold."""
    split_stats = F.struct(
        "threshold",
        "gain",
        "n_below",
        "n_above",
        (F.col("churned_below") / F.col("n_below")).alias("rate_below"),
        (F.col("churned_above") / F.col("n_above")).alias("rate_above"),
    )
    best_splits = (
        compute_candidate_splits(
            filter_labelled(customers), columns, F.lit(ROOT_NODE_ID)
        )
        .groupBy("slot")
        .agg(F.min_by(split_stats, F.struct(-F.col("gain"), "threshold")).alias("cut"))
    )
    column_names_df = create_local_df(
        customers.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return column_names_df.join(best_splits, "slot", "left").select(
        "column_name", "cut.*"
    )


def fit_rule_tree(
    customers: DataFrame,
    columns: Sequence[str] = NUMERIC_ATTRIBUTES,
    max_depth: int = 3,
    min_leaf_percent: int = 1,
) -> DataFrame:
    """Fit a decision tree in which node k has children 2k (at or below the threshold) and 2k + 1.

    Each side of a split holds at least ``min_leaf_percent`` of all rows. Ties are broken by column order,
    then by lowest threshold. Each level takes one pass, and only the chosen splits are collected to the driver.
    """
    train_df = filter_labelled(customers).where(all_not_null(columns))
    n_rows, n_churned = train_df.agg(*churn_counts()).first()
    nodes = {ROOT_NODE_ID: Node(ROOT_NODE_ID, n_rows, n_churned)} if n_rows else {}
    frontier = list(nodes)
    for _ in range(max_depth):
        if not frontier:
            break
        leaf_id = _route_to_leaf(nodes, ROOT_NODE_ID)
        candidates = compute_candidate_splits(
            train_df.where(leaf_id.isin(frontier)), columns, leaf_id
        )
        valid_splits = candidates.where(
            (F.col("gain") > 0)
            & (F.least("n_below", "n_above") * 100 >= n_rows * min_leaf_percent)
        )
        best_split = F.min_by(
            F.struct(*candidates.columns), F.struct(-F.col("gain"), "slot", "threshold")
        )
        frontier = []
        for split in (
            valid_splits.groupBy("node")
            .agg(best_split.alias("cut"))
            .select("cut.*")
            .collect()
        ):
            left, right = 2 * split.node, 2 * split.node + 1
            nodes[split.node] = nodes[split.node]._replace(
                split_column=columns[split.slot], threshold=split.threshold
            )
            nodes[left] = Node(left, split.n_below, split.churned_below)
            nodes[right] = Node(right, split.n_above, split.churned_above)
            frontier += [left, right]
    schema = "node_id int, n_rows bigint, n_churned bigint, split_column string, threshold double"
    return create_local_df(customers.sparkSession, sorted(nodes.values()), schema)


def _route_to_leaf(nodes: dict[int, Node], node_id: int) -> Column:
    """Build an expression for the ID of the leaf that a row reaches from the given node."""
    node = nodes[node_id]
    if node.split_column is None:
        return F.lit(node_id)
    goes_left = F.col(node.split_column) <= node.threshold
    return F.when(goes_left, _route_to_leaf(nodes, 2 * node_id)).otherwise(
        _route_to_leaf(nodes, 2 * node_id + 1)
    )
