"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``.

The output directory of a load or upsert job is also a valid ``data_dir``: its ``customers`` table is read
in place of ``customer_records``.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import CUSTOMER_COLUMNS, TABLE_SCHEMAS, to_ddl
from holdfast.sources.table import Table

# Limit the micro-batch size when processing a backlog, and never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        input_path(data_dir, name)
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    published = find_published_customers(spark, data_dir)
    return (
        published.read().select(*CUSTOMER_COLUMNS)
        if published
        else read_input(spark, data_dir, "customer_records")
    )


def find_published_customers(spark: SparkSession, data_dir: str) -> Table | None:
    """Return the ``customers`` table if it exists and ``data_dir`` has no ``customer_records``."""
    table = Table(spark, f"{data_dir}/customers")
    return (
        table
        if table.exists()
        and not files.exists(spark, input_path(data_dir, "customer_records"))
        else None
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # Spark needs a glob pattern to stream a single file; this one also matches a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .options(**FILE_STREAM_OPTIONS)
        .parquet(pattern)
    )


def read_stream_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch-read a streaming input. A stream may start before its path exists, so a missing path reads as empty."""
    if files.exists(spark, input_path(data_dir, name)):
        return read_input(spark, data_dir, name)
    return create_local_df(spark, [], to_ddl(TABLE_SCHEMAS[name]))
