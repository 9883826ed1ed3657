"""Bin training rows into blocks with one byte per feature, using the same split thresholds as MLlib's trees."""

import sys
from collections.abc import Sequence

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import java

# MLlib computes split thresholds from a sample of about this many rows. The trees still train on all rows.
SPLIT_SAMPLE_ROWS = 10_000
# No bin index exceeds this value, so a node that splits on it routes every row to its left child.
NO_SPLIT = 255
EPSILON = sys.float_info.epsilon


def find_split_thresholds(
    estimator: Estimator, df: DataFrame, n_rows: int
) -> list[np.ndarray]:
    """Return each feature's candidate thresholds, using the same sample as MLlib. That sampler exists only in the JVM."""
    spark = df.sparkSession
    fraction = min(SPLIT_SAMPLE_ROWS / n_rows, 1.0)
    features_df = df.select(F.col(estimator.getFeaturesCol()).alias("inputs"))
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            estimator.getSeed()
        ).nextInt()
        sampled_rdd = features_df._jdf.javaRDD().sample(False, fraction, seed)
        features_df = DataFrame(
            spark._jsparkSession.createDataFrame(
                sampled_rdd, features_df._jdf.schema()
            ),
            spark,
        )
    sample = np.array(
        [
            features
            for (features,) in features_df.select(
                vector_to_array(F.col("inputs"))
            ).collect()
        ]
    )
    return [
        _quantile_thresholds(
            column, fraction * n_rows, min(estimator.getMaxBins(), n_rows)
        )
        for column in sample.T
    ]


def _quantile_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the sample into bins of similar size, padding it with zeros to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 100 * EPSILON * counts.sum():
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum().tolist()
    if len(values) <= n_bins:
        return midpoints
    thresholds = []
    target_count = expected_size / n_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_size / n_bins
    return np.array(thresholds)


def build_indexed_blocks(
    estimator: Estimator,
    df: DataFrame,
    thresholds: Sequence[np.ndarray],
    rows_per_block: int,
) -> JavaObject:
    """Return a ``JavaPairRDD`` of binned blocks keyed by unique id, preserving partitioning and row order."""
    spark = df.sparkSession
    labelled_rdd = df.select(
        estimator.getFeaturesCol(), F.col(estimator.getLabelCol()).cast("double")
    )._jdf.javaRDD()
    lengths = np.array([len(feature_thresholds) for feature_thresholds in thresholds])
    bin_partition = java.create_function(
        spark,
        "Blocks",
        np.concatenate(thresholds),
        lengths,
        rows_per_block,
        labelled_rdd.getNumPartitions(),
    )
    return spark._jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        labelled_rdd.mapPartitionsWithIndex(bin_partition, False)
    )


def persist_blocks(spark: SparkSession, blocks: JavaObject) -> JavaObject:
    """Persist the blocks deserialised in executor memory, spilling to disk if they do not fit."""
    return blocks.persist(
        spark._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
    )


def encode_splits(feature_slots: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
    """Pack each node's feature slot and split bin into the single integer that the tasks read."""
    return 256 * feature_slots + split_bins
