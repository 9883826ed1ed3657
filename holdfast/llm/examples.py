"""Bounded sampling and feature extraction of labelled texts for classifier training."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import sanitize_text
from holdfast.llm.workers import iter_chunks, map_batches

MAX_EXAMPLES = 50_000


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``(key, text, label)`` for the distinct texts of at most ``max_examples`` labelled ids.

    The ids with the smallest hashes are sampled, which also bounds the broadcast size. Labels other than
    0 and 1, and labels with a null id or no matching document, are ignored. Conflicting labels for the
    same id or text resolve to 1.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_df = labels_df.where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    sample = (
        valid_df.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    ).join(F.broadcast(sample), "id")
    grouped_by_text = texts.groupBy(F.xxhash64("text").alias("key"))
    return grouped_by_text.agg(
        F.min("text").alias("text"), F.max("label").alias("label")
    )


def collect_feature_matrix(
    examples: DataFrame,
    feature_fn: Callable[[pa.Array, np.ndarray], np.ndarray],
    num_features: int,
    max_examples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute features on the executors and collect them with the labels, in an order independent of partitioning."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            matrix = feature_fn(chunk["text"], chunk["label"].to_numpy()).astype(
                np.float32
            )
            yield chunk.select(["key", "label"]).append_column(
                "features", pa.array([row.tobytes() for row in matrix])
            )

    features_df = map_batches(
        examples, featurize_batches, "key long, label int, features binary"
    )
    table = features_df.orderBy("key").limit(max_examples).toArrow()
    matrix = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(
        -1, num_features
    )
    return matrix, table["label"].to_numpy().astype(np.float32)
