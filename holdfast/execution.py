"""Helpers for materializing intermediate results and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.files import get_shared_folder, temporary_folder

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_CONCURRENT_JOBS = 6


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def stored(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize the DataFrame as a temporary Parquet table in the shared directory, deleted on exit.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics.
    """
    spark = reader or rows.sparkSession
    with temporary_folder(spark, "rows") as temp_dir:
        rows.write.parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame on the executors and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its estimated size in bytes."""
    checkpointed_df = checkpoint(rows)
    return (
        checkpointed_df,
        checkpointed_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0,
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the DataFrame and add a broadcast hint if it fits in ``max_bytes``. Otherwise joins shuffle it."""
    checkpointed_df, size_bytes = checkpoint_with_size(rows)
    return F.broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df


def run_in_parallel(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently.

    Run sequentially, iterative fits and small writes leave most executors idle between stages.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
