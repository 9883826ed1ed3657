"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import io
import operator
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.files import create_file_atomically, new_scratch_path

CHUNK_BYTES = 2 * 2**20

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def iter_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to about ``target_size``. Rows are never split."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(sizes)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding about ``target_bytes`` of ``column``, however large Spark's batches are."""
    for batch in batches:
        for row_slice in iter_slices(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


@contextmanager
def lean_memory() -> Iterator[None]:
    """Use Arrow's system memory pool and release unused memory to the OS on exit.

    Python workers are reused across tasks, and Arrow's default allocator would retain its peak allocation.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema
) -> DataFrame:
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with lean_memory():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], np.ndarray],
    data_type: str,
) -> Column:
    """Apply ``func`` to the texts in chunks through an Arrow UDF, returning a column with one number per text."""
    ship_library(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        with lean_memory():
            return pa.array(
                np.concatenate(
                    [func(chunk["text"]) for chunk in iter_chunks([batch], "text")]
                )
            )

    return F.arrow_udf(process_batch, data_type)(text)


def tree_sum_partitions(
    df: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Sum one fixed-size array per partition, using tree aggregation to limit how many arrays a task merges."""

    def serialise_summary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = io.BytesIO()
        np.save(buffer, summarise(batches))
        yield pa.record_batch({"summary": [buffer.getvalue()]})

    summaries_rdd = map_batches(df, serialise_summary, "summary binary").rdd.map(
        lambda row: np.load(io.BytesIO(row.summary))
    )
    depth = 2 if summaries_rdd.getNumPartitions() <= 1024 else 4
    return summaries_rdd.treeAggregate(
        summarise(iter(())), operator.add, operator.add, depth
    )
