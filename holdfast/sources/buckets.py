"""Parquet folders exposed to Spark as bucketed tables.

Joins and aggregations on the bucket columns read each bucket in one task and avoid a shuffle.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import qualify_path, unique_name


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet dataset hashed into ``buckets`` buckets on the ``by`` columns, with each file sorted by them."""

    spark: SparkSession
    path: str
    schema: StructType
    by: Sequence[str]
    buckets: int

    def append(self, df: DataFrame) -> None:
        """Repartition by the bucket columns and append one file to each bucket that receives rows."""
        typed_df = df.select(
            *(df[field.name].cast(field.dataType) for field in self.schema.toNullable())
        )
        with self._table() as table_name:
            typed_df.repartition(self.buckets, *self.by).write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Read the files currently in the folder as a bucketed DataFrame."""
        with self._table() as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the folder as an external table and yield the table name.

        Bucketing metadata can only be stored in the catalog. Dropping the table leaves the files in place.
        """
        table_name = unique_name("bucketed").replace("-", "_")
        bucket_cols = ", ".join(self.by)
        location = (
            qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
