"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write
goes to a new directory under ``data/`` and becomes visible once a manifest under ``versions/``
references it. Readers never see a partial write, an interrupted job leaves the previous version intact,
and nothing is ever deleted. Each table supports one writer at a time. Keyed tables are bucketed by
key hash, so joins shuffle only the lookup keys and changes, never the stored rows.
"""

import dataclasses
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.execution import (
    MAX_BROADCAST_BYTES,
    run_in_parallel,
    get_shuffle_partitions,
)
from holdfast.sources import files
from holdfast.sources.buckets import BucketedFolder
from holdfast.sources.keys import (
    KEY_HASH_COL,
    bucket_pruning_filter,
    filter_by_keys,
    with_key_hash,
)
from holdfast.sources.local import to_struct_type, create_local_df

DELETED_COL = "_deleted"
WRITE_VERSION_COL = "_written_in"
BUCKETED, PARTED = "bucketed", "parted"

MAX_CHANGE_FOLDERS = 16
MAX_PARTITION_FOLDERS = 16
# Compaction rewrites the whole table only once pending changes reach this fraction of its size.
REWRITE_SHARE = 0.25


@dataclasses.dataclass(frozen=True)
class Version:
    """Manifest listing the directories that make up a table snapshot."""

    number: int
    schema: dict
    key: Sequence[str] = ()
    parts: Sequence[str] = ()
    changes: Sequence[str] = ()
    label: str | None = None
    buckets: int = 0

    def but(self, **overrides) -> "Version":
        return dataclasses.replace(self, **overrides)


class Table:
    """A versioned table. A write's ``label`` is an idempotency key that lets a restarted job skip it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return self._newest_number() > 0

    def has_label(self, label: str) -> bool:
        """Return whether the latest version has this label."""
        return self.exists() and self._version().label == label

    def create(self, schema: str | StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(self._next_version(to_struct_type(schema), key))

    def replace(
        self, rows: DataFrame, key: Sequence[str] = (), label: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed snapshot."""
        version = self._next_version(rows.schema, key, label)
        version = version.but(parts=[self._write(rows, version)])
        self._commit(version)
        return self._rows(version)

    def adopt(
        self, partition_path: str, schema: StructType, label: str | None = None
    ) -> DataFrame:
        """Like ``replace``, but reference a partition that ``write_partitioned`` wrote next to the table.

        Only the columns in ``schema`` are read. The table is empty if the partition does not exist.
        """
        parts = (
            ["/".join(["..", "..", *partition_path.split("/")[-2:]])]
            if files.exists(self.spark, partition_path)
            else []
        )
        version = self._next_version(schema, label=label).but(parts=parts)
        self._commit(version)
        return self._rows(version)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows unless the latest version has the same label. Small parts are compacted periodically."""
        current = self._version()
        if current.label != label:
            parts = [*current.parts, self._write(rows, current)]
            if len(parts) > MAX_PARTITION_FOLDERS:
                parts.sort(key=lambda part: -self._size([part]))
                large_parts = parts[: len(parts) // 2]
                small_parts = parts[len(parts) // 2 :]
                parts = [
                    *large_parts,
                    self._write(
                        self._rows(current.but(parts=small_parts, changes=[])), current
                    ),
                ]
            self._commit(
                current.but(number=current.number + 1, parts=parts, label=label)
            )

    def merge(self, rows: DataFrame, delete_condition: Column | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows with the same key. Rows matching ``delete_condition`` are deletes.

        Only the changes are written, and the operation is idempotent.
        """
        current = self._version()
        number = current.number + 1
        changes_df = rows.select(
            *StructType.fromJson(current.schema).names,
            (F.lit(False) if delete_condition is None else delete_condition).alias(
                DELETED_COL
            ),
            F.lit(number).cast("bigint").alias(WRITE_VERSION_COL),
        )
        new_version = current.but(
            number=number, changes=[*current.changes, self._write(changes_df, current)]
        )
        self._commit(
            self._compacted(new_version)
            if len(new_version.changes) > MAX_CHANGE_FOLDERS
            else new_version
        )

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given version (the latest by default), optionally filtered to ``keys``."""
        return self._rows(self._version(version), keys)

    def folders(self) -> list[str]:
        """Return the data directories referenced by the latest version."""
        version = self._version()
        return [self._location(folder) for folder in (*version.parts, *version.changes)]

    def unused_folders(self) -> list[str]:
        """Return the directories left by earlier versions and interrupted writes, for a retention policy to expire."""
        data_paths = map(
            self._location, files.list_names(self.spark, f"{self.path}/data")
        )
        parent = self.path.rpartition("/")[0] or "."
        siblings = {
            name: Table(self.spark, f"{parent}/{name}")
            for name in files.list_names(self.spark, parent)
        }
        referenced = {
            part.split("/")[-2]
            for table in siblings.values()
            if table.exists()
            for part in table.folders()
        }
        orphan_paths = [
            f"{parent}/{name}"
            for name in siblings.keys() - referenced
            if name.startswith(f"{PARTED}-")
        ]
        return sorted({*data_paths, *orphan_paths} - set(self.folders()))

    def _next_version(
        self, schema: StructType, key: Sequence[str] = (), label: str | None = None
    ) -> Version:
        n_buckets = get_shuffle_partitions(self.spark) if key else 0
        return Version(
            self._newest_number() + 1,
            schema.jsonValue(),
            key,
            label=label,
            buckets=n_buckets,
        )

    def _rows(self, version: Version, keys: DataFrame | None = None) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        scans = [
            self._scan(version.parts, schema, version),
            *([self._changes(version)] if version.changes else []),
        ]
        if keys is not None:
            pruning_filter = bucket_pruning_filter(keys, version.key)
            scans = [
                filter_by_keys(df.where(pruning_filter), keys, version.key, "left_semi")
                for df in scans
            ]
        if not version.changes:
            return scans[0].drop(KEY_HASH_COL)
        rows, changes = scans
        upserts_df = (
            _get_latest_changes(changes, version)
            .where(~F.col(DELETED_COL))
            .drop(DELETED_COL, WRITE_VERSION_COL)
        )
        # Keys take several times more space in memory than on disk.
        use_broadcast = 4 * self._size(version.changes) <= MAX_BROADCAST_BYTES
        return (
            filter_by_keys(rows, changes, version.key, "left_anti", use_broadcast)
            .unionByName(upserts_df)
            .drop(KEY_HASH_COL)
        )

    def _changes(self, version: Version) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add(DELETED_COL, "boolean")
            .add(WRITE_VERSION_COL, "long")
        )
        return self._scan(version.changes, schema, version)

    def _compacted(self, version: Version) -> Version:
        if self._size(version.changes) >= REWRITE_SHARE * self._size(version.parts):
            return version.but(
                parts=[self._write(self._rows(version), version)], changes=[]
            )
        return version.but(
            changes=[
                self._write(
                    _get_latest_changes(self._changes(version), version), version
                )
            ]
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, self._location(folder))
            for folder in folders
        )

    def _scan(
        self, folders: Sequence[str], schema: StructType, version: Version
    ) -> DataFrame:
        """Read the given directories, including the key hash column for keyed tables."""
        paths = [self._location(folder) for folder in folders]
        if paths and all(folder.startswith(BUCKETED) for folder in folders):
            bucket_spec = (
                StructType([*schema]).add(KEY_HASH_COL, "long"),
                [KEY_HASH_COL],
                version.buckets,
            )
            return reduce(
                DataFrame.union,
                (
                    BucketedFolder(self.spark, path, *bucket_spec).read()
                    for path in paths
                ),
            )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        rows = (
            reader.parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema.toNullable())
        )
        return with_key_hash(rows, version.key) if version.key else rows

    def _write(self, rows: DataFrame, version: Version) -> str:
        folder = files.unique_name(BUCKETED if version.key else "part")
        if version.key:
            rows = with_key_hash(rows, version.key)
            path = self._location(folder)
            BucketedFolder(
                rows.sparkSession, path, rows.schema, [KEY_HASH_COL], version.buckets
            ).append(rows)
        else:
            rows.write.parquet(self._location(folder))
        return folder

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _commit(self, version: Version) -> None:
        files.create_text(
            self.spark,
            self._version_file(version.number),
            json.dumps(dataclasses.asdict(version)),
        )

    def _version(self, number: int | None = None) -> Version:
        number = number or self._newest_number()
        if not number:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        low, high = 0, 1
        while files.exists(self.spark, self._version_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            found = files.exists(self.spark, self._version_file(mid))
            low, high = (mid, high) if found else (low, mid)
        return low

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def publish(
    rows: DataFrame, folder: str, name: str, label: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in an output directory and return the committed snapshot."""
    return Table(rows.sparkSession, f"{folder}/{name}").replace(rows, label=label)


def publish_all(
    tables: Mapping[str, DataFrame], folder: str, label: str | None = None
) -> dict[str, DataFrame]:
    """Publish multiple tables in parallel."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_in_parallel(
                spark, lambda name: publish(tables[name], folder, name, label), tables
            ),
        )
    )


def write_partitioned(rows: DataFrame, partition_col: str, folder: str) -> str:
    """Write rows partitioned by a column to a new path under ``folder``, for use with ``Table.adopt``."""
    output_path = f"{folder}/{files.unique_name(PARTED)}"
    rows.write.partitionBy(partition_col).parquet(output_path)
    return output_path


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version of the table ``name`` from a job's output directory."""
    return Table(spark, f"{folder}/{name}").read()


def _get_latest_changes(changes: DataFrame, version: Version) -> DataFrame:
    if len(version.changes) == 1:
        return changes
    version_rank = F.rank().over(
        Window.partitionBy(*version.key).orderBy(F.desc(WRITE_VERSION_COL))
    )
    return changes.withColumn("_age", version_rank).where("_age = 1").drop("_age")
