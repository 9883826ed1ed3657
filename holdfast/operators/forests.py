"""Train MLlib-equivalent random forests on large datasets, using histograms over blocks of binned features.

MLlib passes each row through all trees, touching all their histograms. Here each task passes its rows through
one tree at a time, which keeps that tree's histogram in the CPU cache. Split thresholds, bootstrap samples and
candidate features match MLlib's and all counts are integers, so the resulting forest is identical.

Trees use the same heap layout as in ``boosting``, one per array row. The inner loops are in ``java/Forest.java``.
"""

import math
from collections.abc import Sequence

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from holdfast import java
from holdfast.operators import binning
from holdfast.operators.binning import NO_SPLIT
from holdfast.operators.ensembles import (
    LEAF_NODE_DEFAULTS,
    count_single_pass_levels,
    load_with_trees,
)
from holdfast.sources.files import temporary_folder

SUPPORTED_PARAMS = {"featuresCol", "labelCol", "numTrees", "maxDepth", "seed"}
MAX_DEPTH = 10
ROWS_PER_BLOCK = 16_000


def supports(estimator: Estimator, rows: DataFrame) -> bool:
    """Return whether the estimator is a random forest with default sampling that MLlib would also grow level by level."""
    if type(estimator) is not RandomForestClassifier:
        return False
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    if not explicit_params <= SUPPORTED_PARAMS or estimator.getNumTrees() < 2:
        return False
    feature_attrs, label_attrs = (
        rows.schema[name].metadata.get("ml_attr", {})
        for name in _get_input_columns(estimator)
    )
    if (
        "attrs" in feature_attrs
        or not feature_attrs.get("num_attrs")
        or label_attrs.get("num_vals") != 2
    ):
        return False
    return (
        0
        < estimator.getMaxDepth()
        <= min(
            MAX_DEPTH, count_single_pass_levels(estimator, feature_attrs["num_attrs"])
        )
    )


def fit(
    estimator: RandomForestClassifier, rows: DataFrame, n_rows: int
) -> RandomForestClassificationModel:
    """Fit the same model as ``estimator.fit(rows)``. Requires exactly ``n_rows`` rows, continuous features and two classes."""
    spark = rows.sparkSession
    n_trees = estimator.getNumTrees()
    depth = estimator.getMaxDepth()
    cuts = binning.find_split_thresholds(estimator, rows, n_rows)
    bootstrap_fn = java.create_function(
        spark, "Forest$Draw", n_trees, str(estimator.getSeed())
    )
    binned = binning.build_indexed_blocks(
        estimator, rows, cuts, ROWS_PER_BLOCK
    ).values()
    blocks = binning.persist_blocks(
        spark, binned.mapPartitionsWithIndex(bootstrap_fn, False)
    )
    try:
        forest = _grow_trees(spark, blocks, estimator, cuts)
    finally:
        blocks.unpersist(False)
    trees = [
        _to_mllib_nodes(
            {name: values[tree_id].tolist() for name, values in forest.items()}, cuts
        )
        for tree_id in range(n_trees)
    ]
    with temporary_folder(spark, "trees") as folder:
        estimator.copy().setNumTrees(1).setMaxDepth(0).setBootstrap(False).fit(
            rows.limit(1)
        ).save(folder)
        params = {"numTrees": n_trees, "maxDepth": depth, "bootstrap": True}
        return load_with_trees(
            spark,
            folder,
            RandomForestClassificationModel,
            trees,
            [1.0] * n_trees,
            **params,
        )


def _get_input_columns(estimator: RandomForestClassifier) -> tuple[str, str]:
    return estimator.getFeaturesCol(), estimator.getLabelCol()


def _grow_trees(
    spark: SparkSession,
    blocks: JavaObject,
    estimator: RandomForestClassifier,
    cuts: Sequence[np.ndarray],
) -> dict[str, np.ndarray]:
    """Grow all trees, making one pass over the blocks per level."""
    n_trees = estimator.getNumTrees()
    depth = estimator.getMaxDepth()
    features_per_node = math.ceil(math.sqrt(len(cuts)))
    n_bins = max(map(len, cuts)) + 1
    shape = (n_trees, 2 ** (depth + 1))
    forest = {"slot": np.zeros(shape, int), "bin": np.full(shape, NO_SPLIT)}
    forest |= {"gain": np.zeros(shape), "classes": np.zeros((*shape, 2))}
    feature_sampler = java.create_function(
        spark,
        "Forest$Candidates",
        str(estimator.getSeed()),
        len(cuts),
        features_per_node,
    )
    # Order matters: a node's candidate features depend on its position in this list.
    frontier = [(tree, 1) for tree in reversed(range(n_trees))]
    for level in range(depth):
        if not frontier:
            break
        level_start, (trees, nodes) = 2**level, np.array(frontier).T
        candidates = np.zeros((n_trees, level_start, features_per_node), int)
        candidates[trees, nodes - level_start] = java.to_numpy(
            spark, feature_sampler.next(len(frontier))
        ).reshape(-1, features_per_node)
        routes = binning.encode_splits(forest["slot"], forest["bin"])[:, :level_start]
        best_splits = _find_best_splits(
            spark, blocks, routes, candidates, level, n_bins
        )
        tree_order, children = (
            _get_tree_order(spark, list(dict.fromkeys(trees.tolist()))),
            [],
        )
        for tree, node in sorted(frontier, key=lambda entry: tree_order[entry[0]]):
            gain, candidate, split_bin, *child_counts = best_splits[tree][
                node - level_start
            ]
            forest["classes"][tree, node] = (
                child_counts[0] + child_counts[2],
                child_counts[1] + child_counts[3],
            )
            if gain > 0:
                forest["slot"][tree, node] = candidates[
                    tree, node - level_start, int(candidate)
                ]
                forest["bin"][tree, node], forest["gain"][tree, node] = split_bin, gain
                for child, class_counts in (
                    (2 * node, child_counts[:2]),
                    (2 * node + 1, child_counts[2:]),
                ):
                    forest["classes"][tree, child] = class_counts
                    if all(class_counts):
                        children.append((tree, child))
        frontier = children[::-1]
    return forest


def _find_best_splits(
    spark: SparkSession,
    blocks: JavaObject,
    routes: np.ndarray,
    candidates: np.ndarray,
    level: int,
    n_bins: int,
) -> dict[int, list]:
    """Return the best split of each node at this level, by tree. Each tree's histograms are summed and evaluated in one task."""
    n_trees, _, features_per_node = candidates.shape
    histogram_fn = java.create_function(
        spark, "Forest$Histograms", routes, candidates, level, features_per_node, n_bins
    )
    partitioner = spark._jvm.org.apache.spark.HashPartitioner(
        min(n_trees, spark.sparkContext.defaultParallelism)
    )
    partial_histograms = (
        blocks.glom().flatMapToPair(histogram_fn).partitionBy(partitioner)
    )
    histograms = partial_histograms.reduceByKey(
        partitioner, java.adder(spark.sparkContext)
    )
    best_splits = histograms.mapValues(
        java.create_function(spark, "Forest$BestSplits", features_per_node, n_bins)
    ).collect()
    return {
        pair._1(): java.to_numpy(spark, pair._2()).reshape(-1, 7).tolist()
        for pair in best_splits
    }


def _get_tree_order(spark: SparkSession, trees: Sequence[int]) -> dict[int, int]:
    """Map each tree to its processing position within a level. MLlib follows the iteration order of a Scala map."""
    scala_map = spark._jvm.scala.collection.mutable.HashMap()
    for tree in trees:
        scala_map.update(tree, tree)
    ordered_trees = scala_map.toMap(None).keysIterator().mkString(",").split(",")
    return {int(tree): position for position, tree in enumerate(ordered_trees)}


def _to_mllib_nodes(tree: dict[str, list], cuts: Sequence[np.ndarray]) -> list[dict]:
    """Convert a tree to MLlib's persistence format, merging sibling leaves that predict the same class."""
    nodes = []

    def add_subtree(index: int) -> dict:
        retained, churned = class_counts = tree["classes"][index]
        probs = [count / max(retained + churned, 1) for count in class_counts]
        node = {
            "id": len(nodes),
            "prediction": float(churned > retained),
            "rawCount": int(retained + churned),
        }
        node |= {
            "impurity": 1 - probs[0] * probs[0] - probs[1] * probs[1],
            "impurityStats": class_counts,
            **LEAF_NODE_DEFAULTS,
        }
        nodes.append(node)
        if (split_bin := tree["bin"][index]) != NO_SPLIT:
            left = add_subtree(2 * index)
            right = add_subtree(2 * index + 1)
            feature_index = tree["slot"][index]
            if (
                left["leftChild"] < 0
                and right["leftChild"] < 0
                and left["prediction"] == right["prediction"]
            ):
                del nodes[-2:]
            else:
                split = {
                    "featureIndex": feature_index,
                    "leftCategoriesOrThreshold": [cuts[feature_index].item(split_bin)],
                }
                node.update(
                    gain=tree["gain"][index],
                    split=LEAF_NODE_DEFAULTS["split"] | split,
                    leftChild=left["id"],
                    rightChild=right["id"],
                )
        return node

    add_subtree(1)
    return nodes
