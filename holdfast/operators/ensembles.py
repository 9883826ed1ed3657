"""Replace the trees of MLlib ensembles via their persistence format, and flatten ensembles for scoring."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast import java
from holdfast.sources.files import temporary_folder
from holdfast.sources.local import create_local_df

# A flattened tree uses as much memory as a complete tree of the same depth.
MAX_FLAT_DEPTH = 10
# Placeholder values for the split fields of a leaf node.
LEAF_NODE_DEFAULTS = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


def flatten_ensemble(spark: SparkSession, model: Model) -> JavaObject | None:
    """Flatten a binary random forest or GBT model for ``java/Trees.java``. Return None if only MLlib can score it."""
    if (
        type(model) not in (RandomForestClassificationModel, GBTClassificationModel)
        or model.numClasses != 2
    ):
        return None
    trees = java.create_function(
        spark,
        "Trees",
        model._java_obj,
        type(model) is not GBTClassificationModel,
        MAX_FLAT_DEPTH,
    )
    return trees if trees.isWhole() else None


def load_with_trees(
    spark: SparkSession,
    saved: str,
    kind: type[Model],
    trees: Sequence[list[dict]],
    weights: Sequence[float],
    **params,
) -> Model:
    """Load the ensemble at path ``saved``, overriding its trees and ``params``. Nodes must precede their children."""

    def update_metadata(metadata_json: str, **fields) -> str:
        parsed = json.loads(metadata_json)
        overrides = {
            name: value
            for name, value in params.items()
            if name in parsed["defaultParamMap"]
        }
        return json.dumps(
            parsed | fields | {"paramMap": parsed["paramMap"] | overrides}
        )

    metadata = update_metadata(
        spark.read.text(f"{saved}/metadata").first()[0], numTrees=len(trees)
    )
    metadata_df = spark.read.parquet(f"{saved}/treesMetadata")
    schema = spark.read.parquet(f"{saved}/data").schema
    tree_metadata = update_metadata(metadata_df.first()[1])
    nodes = [
        dict(zip(schema.names, (tree_id, node)))
        for tree_id, tree in enumerate(trees)
        for node in tree
    ]
    tables = {
        "treesMetadata": create_local_df(
            spark,
            [(i, tree_metadata, w) for i, w in enumerate(weights)],
            metadata_df.schema.toDDL(),
        ),
        "data": spark.createDataFrame(
            pa.Table.from_pylist(nodes, to_arrow_schema(schema)), schema
        ),
    }
    with temporary_folder(spark, "trees") as folder:
        create_local_df(spark, [(metadata,)], "value string").coalesce(1).write.text(
            f"{folder}/metadata"
        )
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{folder}/{name}")
        return kind.load(folder)


def truncate_forest(
    spark: SparkSession, forest: RandomForestClassificationModel, depths: Iterable[int]
) -> dict[int, RandomForestClassificationModel]:
    """Return the forest truncated to each of ``depths``, none of which may exceed its own depth.

    Forests are grown level by level, so truncating one is equivalent to training a shallower forest on the same
    data and seed. This only holds if each retained level was grown in one pass: see ``count_single_pass_levels``.
    """
    forests = {depth: forest for depth in depths}
    if shallower_depths := [depth for depth in forests if depth < forest.getMaxDepth()]:
        with temporary_folder(spark, "trees") as folder:
            forest.save(folder)
            tree_ids, nodes = (
                column.to_pylist()
                for column in spark.read.parquet(f"{folder}/data").toArrow().columns
            )
            trees = [{} for _ in range(forest.getNumTrees)]
            for tree_id, node in zip(tree_ids, nodes):
                trees[tree_id][node["id"]] = node
            for depth in shallower_depths:
                truncated = [_truncate_tree(tree, depth) for tree in trees]
                forests[depth] = load_with_trees(
                    spark,
                    folder,
                    type(forest),
                    truncated,
                    [1.0] * len(truncated),
                    maxDepth=depth,
                )
    return forests


def count_single_pass_levels(forest: RandomForestClassifier, n_features: int) -> int:
    """Count the levels guaranteed to take one pass each because their two-class histograms fit in ``maxMemoryInMB``."""
    root_bytes = (
        forest.getNumTrees()
        * math.ceil(math.sqrt(n_features))
        * (forest.getMaxBins() + 1)
        * 3
        * 8
    )
    return (forest.getMaxMemoryInMB() * 2**20 // root_bytes).bit_length()


def _truncate_tree(tree: Mapping[int, dict], depth: int) -> list[dict]:
    """Truncate a tree to ``depth``, merging sibling leaves that predict the same class, as MLlib does."""
    nodes = []

    def add_subtree(node: dict, remaining_depth: int) -> dict:
        new_node = node | LEAF_NODE_DEFAULTS | {"id": len(nodes)}
        nodes.append(new_node)
        if remaining_depth and node["leftChild"] >= 0:
            left, right = (
                add_subtree(tree[node[side]], remaining_depth - 1)
                for side in ("leftChild", "rightChild")
            )
            if (
                left["leftChild"] < 0
                and right["leftChild"] < 0
                and left["prediction"] == right["prediction"]
            ):
                del nodes[-2:]
            else:
                new_node.update(
                    gain=node["gain"],
                    split=node["split"],
                    leftChild=left["id"],
                    rightChild=right["id"],
                )
        return new_node

    add_subtree(tree[0], depth)
    return nodes
