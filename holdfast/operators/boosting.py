"""Histogram-based training of MLlib gradient-boosted trees on blocks of binned features, for large datasets.

MLlib visits one object per row at every level of every tree. Here features are bit-packed and counted a byte
at a time, each node partitions 64 rows at once, and only the smaller of two siblings is counted: the other's
histogram is derived by subtraction from the parent's. Split thresholds, loss, step sizes and the resulting model
match MLlib's. Ties go to the first split, whereas in MLlib they depend on rounding. The blocks stay in the
executor JVMs across all passes; the inner loops are in ``java/Boosting.java``.

A tree is stored as arrays in binary heap order: node ``n`` has children ``2n`` and ``2n + 1``, and the root is 1.
A row goes right if its bin is greater than the node's, so a leaf routes all its rows to its left child.
"""

import math
from collections.abc import Sequence

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from holdfast import java
from holdfast.operators import binning
from holdfast.operators.binning import EPSILON, NO_SPLIT
from holdfast.operators.ensembles import LEAF_NODE_DEFAULTS, load_with_trees
from holdfast.sources.files import temporary_folder

SUPPORTED_PARAMS = {
    "featuresCol",
    "labelCol",
    "maxIter",
    "maxDepth",
    "stepSize",
    "seed",
}
MAX_DEPTH = 8
BLOCK_ROWS = 16_000
MAX_TASK_ROWS = 4_000_000
# Margins are updated incrementally, and recomputed from the trees at this interval to keep the lineage short.
MAX_UNCACHED_ROUNDS = 10
TIE_TOLERANCE = 1e-10


def is_supported(estimator: Estimator) -> bool:
    """Return whether the estimator is a GBTClassifier without sampling, weights or other MLlib-only settings."""
    if type(estimator) is not GBTClassifier:
        return False
    set_params = {param.name for param in estimator.params if estimator.isSet(param)}
    return (
        set_params <= SUPPORTED_PARAMS
        and estimator.getMaxIter() > 0
        and 0 < estimator.getMaxDepth() <= MAX_DEPTH
    )


def packing(cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return the byte index, bit offset and bit mask of each feature's bin within a packed row."""
    bit_widths = [len(thresholds).bit_length() for thresholds in cuts]
    used_bits = []
    places = np.zeros((len(cuts), 3), int)
    for feature_idx in sorted(range(len(cuts)), key=lambda i: -bit_widths[i]):
        byte = next(
            (
                byte
                for byte, n_used in enumerate(used_bits)
                if n_used + bit_widths[feature_idx] <= 8
            ),
            len(used_bits),
        )
        if byte == len(used_bits):
            used_bits.append(0)
        places[feature_idx] = (
            byte,
            used_bits[byte],
            (2 ** bit_widths[feature_idx] - 1) << used_bits[byte],
        )
        used_bits[byte] += bit_widths[feature_idx]
    return places


def fit(
    estimator: GBTClassifier, rows: DataFrame, n_rows: int
) -> GBTClassificationModel:
    """Fit a model equivalent to ``estimator.fit(rows)``. Features must be continuous and ``n_rows`` exact."""
    spark = rows.sparkSession
    depth = estimator.getMaxDepth()
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    cuts = binning.find_split_thresholds(estimator, rows, n_rows)
    base_rdd = binning.persist_blocks(
        spark, _build_blocks(estimator, rows, n_rows, cuts)
    )
    places = packing(cuts)
    trees, cached_rdds = [], []
    try:
        for weight in weights:
            # In the first round all margins are 0 and the residuals are the signs of the labels.
            source_rdd, trees_to_apply = (
                (cached_rdds[-1], trees[-1:])
                if len(trees) % MAX_UNCACHED_ROUNDS
                else (base_rdd, trees)
            )
            cached_rdds.append(
                binning.persist_blocks(
                    spark,
                    source_rdd.map(
                        _create_ensemble_function(
                            spark, "Advance", trees_to_apply, places, depth
                        )
                    ),
                )
            )
            trees.append(_grow_tree(spark, cached_rdds[-1], depth, cuts, weight))
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist(False)
        sums_of_squares = _sum_over_blocks(
            spark,
            base_rdd,
            _create_ensemble_function(spark, "LeafSquares", trees, places, depth),
        ).reshape(len(trees), -1)
    finally:
        for blocks in (base_rdd, *cached_rdds):
            blocks.unpersist(False)
    nodes = [
        _to_mllib_nodes(tree, tree_sums, cuts)
        for tree, tree_sums in zip(trees, sums_of_squares)
    ]
    with temporary_folder(spark, "trees") as folder:
        estimator.copy().setMaxIter(1).setMaxDepth(0).fit(rows.limit(1)).save(folder)
        return load_with_trees(
            spark,
            folder,
            GBTClassificationModel,
            nodes,
            weights,
            maxIter=len(trees),
            maxDepth=depth,
        )


def _build_blocks(
    estimator: GBTClassifier, rows: DataFrame, n_rows: int, cuts: Sequence[np.ndarray]
) -> JavaObject:
    """Build a ``JavaRDD`` of packed blocks, partitioned evenly across the cluster's cores."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(n_rows / BLOCK_ROWS),
        cores * math.ceil(n_rows / (cores * MAX_TASK_ROWS)),
    )
    partitioner = spark._jvm.org.apache.spark.HashPartitioner(n_tasks)
    pack_fn = java.create_function(spark, "Boosting$Pack", packing(cuts))
    return (
        binning.build_indexed_blocks(estimator, rows, cuts, BLOCK_ROWS)
        .mapValues(pack_fn)
        .partitionBy(partitioner)
        .values()
    )


def _encode_tree_splits(tree: dict[str, np.ndarray], places: np.ndarray) -> np.ndarray:
    """Encode each node's split in the integer format that the JVM tasks read."""
    byte, shift, mask = places[tree["slot"]].T
    return (
        byte << 16 | mask << 8 | np.minimum(tree["bin"].astype(int) << shift, NO_SPLIT)
    )


def _create_ensemble_function(
    spark: SparkSession,
    name: str,
    trees: Sequence[dict[str, np.ndarray]],
    places: np.ndarray,
    depth: int,
) -> JavaObject:
    encoded_splits = np.array(
        [_encode_tree_splits(tree, places) for tree in trees], int
    )
    return java.create_function(
        spark,
        f"Boosting${name}",
        encoded_splits,
        np.array([tree["margin"] for tree in trees]),
        depth,
    )


def _sum_over_blocks(
    spark: SparkSession, blocks: JavaObject, summarise: JavaObject
) -> np.ndarray:
    partition_sums = blocks.mapPartitions(summarise)
    add_fn = java.adder(spark.sparkContext)
    return java.to_numpy(
        spark,
        (
            partition_sums.reduce(add_fn)
            if partition_sums.getNumPartitions() <= 256
            else partition_sums.treeReduce(add_fn, 3)
        ),
    )


def _grow_tree(
    spark: SparkSession,
    blocks: JavaObject,
    depth: int,
    cuts: Sequence[np.ndarray],
    weight: float,
) -> dict[str, np.ndarray]:
    """Fit one regression tree to the residuals, making one pass over the blocks per level."""
    size = 2 ** (depth + 1)
    shape = (len(cuts), max(map(len, cuts)) + 1)
    tree = {"slot": np.zeros(size, np.intp), "bin": np.full(size, NO_SPLIT, np.uint8)}
    tree |= {name: np.zeros(size) for name in ("count", "sum", "gain")}
    places, histograms, parents = packing(cuts), {}, []
    for level in range(depth):
        nodes_to_count = (
            [min(2 * n, 2 * n + 1, key=tree["count"].item) for n in parents]
            if level
            else [1]
        )
        if nodes_to_count:
            encoded_splits = _encode_tree_splits(tree, places)
            histogram_fn = java.create_function(
                spark,
                "Boosting$Histograms",
                encoded_splits,
                level,
                np.array(nodes_to_count),
                places,
                shape[1],
            )
            node_histograms = (
                _sum_over_blocks(spark, blocks, histogram_fn)
                .reshape(len(nodes_to_count), *shape, 2)
                .transpose(0, 3, 1, 2)
            )
            sibling_histograms = {
                n ^ 1: histograms[n // 2] - histogram
                for n, histogram in zip(nodes_to_count, node_histograms)
                if level
            }
            histograms = dict(zip(nodes_to_count, node_histograms)) | sibling_histograms
            parents = [
                n
                for n, histogram in histograms.items()
                if _try_split_node(tree, n, histogram)
            ]
    means = tree["sum"] / np.maximum(tree["count"], 1)
    for n in range(1, size // 2):
        if tree["bin"][n] == NO_SPLIT:
            means[2 * n] = means[n]
    return tree | {"margin": weight * means}


def _try_split_node(
    tree: dict[str, np.ndarray], node: int, histogram: np.ndarray
) -> bool:
    """Apply the split with the largest variance reduction in place. Return False if no split reduces variance."""
    left = np.where(histogram[0] > 0, histogram, 0).cumsum(axis=-1)
    right = left[..., -1:] - left
    if node == 1:
        tree["count"][1], tree["sum"][1] = left[:, 0, -1]
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diff / tree["count"][node]) ** 2
    if gains.max() <= EPSILON:
        return False
    feature_idx, split_bin = np.argwhere(gains >= gains.max() * (1 - TIE_TOLERANCE))[0]
    tree["slot"][node], tree["bin"][node], tree["gain"][node] = (
        feature_idx,
        split_bin,
        gains[feature_idx, split_bin],
    )
    for child, child_stats in ((2 * node, left), (2 * node + 1, right)):
        tree["count"][child], tree["sum"][child] = child_stats[
            :, feature_idx, split_bin
        ]
    return True


def _to_mllib_nodes(
    tree: dict[str, np.ndarray], sums_of_squares: np.ndarray, cuts: Sequence[np.ndarray]
) -> list[dict]:
    """Convert the tree to node records in MLlib's persistence format."""
    sums_of_squares, nodes = sums_of_squares.copy(), []
    for n in reversed(range(1, len(sums_of_squares) // 2)):
        sums_of_squares[n] = sums_of_squares[2 * n] + sums_of_squares[2 * n + 1]

    def add_subtree(n: int) -> int:
        count, total, sum_of_squares = stats = [
            tree["count"].item(n),
            tree["sum"].item(n),
            sums_of_squares.item(n),
        ]
        node = {
            "id": len(nodes),
            "prediction": total / count,
            "impurity": (sum_of_squares - total * total / count) / count,
        }
        node |= {"impurityStats": stats, "rawCount": int(count), **LEAF_NODE_DEFAULTS}
        nodes.append(node)
        if (split_bin := tree["bin"].item(n)) != NO_SPLIT:
            feature_idx = tree["slot"].item(n)
            split = LEAF_NODE_DEFAULTS["split"] | {
                "featureIndex": feature_idx,
                "leftCategoriesOrThreshold": [cuts[feature_idx].item(split_bin)],
            }
            node.update(
                gain=tree["gain"].item(n),
                split=split,
                leftChild=add_subtree(2 * n),
                rightChild=add_subtree(2 * n + 1),
            )
        return node["id"]

    add_subtree(1)
    return nodes
