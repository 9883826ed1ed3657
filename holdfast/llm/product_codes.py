"""Product quantisation of vectors to a few bytes, trained with Lloyd's algorithm over a bucketed table.

A vector is split into subvectors, and the subvector at each position is encoded as the nearest centroid
(entry) in that position's codebook. For training, the subvectors are shuffled once into a table bucketed
by (position, entry, salt). Each task aggregates its own bucket locally, so only partial sums are shuffled.
After the centroids are updated, assignments are recomputed and only the changes are appended: a row with
negative weight retracts the old assignment, and a row with positive weight adds the new one. Subvectors
whose assignment is unchanged are neither shuffled nor rewritten.

Identical subvectors are pre-aggregated into one weighted row before the shuffle, and the salt spreads a
skewed centroid over many buckets. The table is stored in the shared folder, so it survives executor loss.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.execution import get_shuffle_partitions, stored
from holdfast.llm.vectors import (
    check_model_size,
    select_exact_dtype,
    is_complete,
    max_abs_value,
    iter_matrices,
    to_matrix,
)
from holdfast.llm.words import to_binary_array
from holdfast.llm.workers import map_batches
from holdfast.sources.buckets import BucketedFolder
from holdfast.sources.files import temporary_folder
from holdfast.sources.local import create_local_df

BUCKET_KEYS = ("position", "entry", "salt")
MEMBERS_PER_BUCKET = 2**21
# Even if every vector maps to one centroid, each salted group is at most a quarter of an average bucket.
GROUPS_PER_BUCKET = 4


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks, where ``entries[position, entry]`` is a centroid subvector."""

    entries: np.ndarray

    @classmethod
    def from_rows(cls, df: DataFrame) -> "Codebooks":
        """Load codebooks from a DataFrame produced by ``as_rows``."""
        table = df.toArrow().sort_by(
            [("position", "ascending"), ("entry", "ascending")]
        )
        positions, width = (
            (len(table["position"].unique()), len(table["part"][0]))
            if len(table)
            else (1, 1)
        )
        return cls(to_matrix(table["part"], width).reshape(positions, -1, width))

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return the codebooks as ``(position, entry, part)`` rows, for storage alongside the codes."""
        rows = (
            (*index, self.entries[index].tolist())
            for index in np.ndindex(self.entries.shape[:2])
        )
        return create_local_df(spark, rows, "position int, entry int, part array<long>")

    def encode(
        self,
        vectors: DataFrame,
        keep: Sequence[str] = ("vec_id",),
        vector_col: str = "vector",
    ) -> DataFrame:
        """Return the ``keep`` columns, a ``code`` with one byte per position, and its squared ``error``.

        No shuffle is needed. Ties resolve to the lowest centroid index, and short vectors are zero-padded.
        Duplicate rows and rows with a null id are all encoded. Null vectors and vectors with a null component
        are dropped. An empty input or empty codebooks give no rows. Other columns are not read, regardless of
        their names. Fails if a vector is longer than the codebooks cover or the error overflows 64 bits.
        """
        valid_df = vectors.where(is_complete(vector_col) & F.lit(self.entries.size > 0))
        valid_df = valid_df.select(
            F.struct(*keep).alias("kept"), F.col(vector_col).alias("vector")
        )
        schema = f"kept {valid_df.schema['kept'].dataType.simpleString()}, code binary, error long"
        return map_batches(valid_df, self._encode_batches, schema).select(
            "kept.*", "code", "error"
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the vector from its code, entirely in the JVM."""
        codebooks = F.from_json(
            F.lit(json.dumps(self.entries.tolist())), "array<array<array<long>>>"
        )

        def lookup_centroid(codebook: Column, position: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substr(code, position + 1, F.lit(1))), 16, 10).cast(
                    "int"
                )
            ]

        return F.flatten(F.transform(codebooks, lookup_centroid))

    def nearest(self, position: int, subvectors: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest centroid, breaking ties by lowest index."""
        codebook = self.entries[position]
        dtype = select_exact_dtype(
            3 * codebook.shape[1] * max_abs_value(codebook, subvectors) ** 2
        )
        codebook = codebook.astype(dtype)
        return (
            (codebook * codebook).sum(axis=1)
            - subvectors.astype(dtype) @ (2 * codebook).T
        ).argmin(axis=1)

    def assigned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with its ``subvectors[row, position]`` and their nearest centroid indices."""
        positions, _, width = self.entries.shape
        for chunk, matrix in iter_matrices(batches, "vector", positions * width):
            subvectors = matrix.reshape(len(matrix), positions, width)
            yield chunk, subvectors, np.column_stack(
                [self.nearest(i, subvectors[:, i]) for i in range(positions)]
            )

    def _encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        positions, _, width = self.entries.shape
        for chunk, subvectors, codes in self.assigned(batches):
            dtype = (
                np.int64
                if positions
                * width
                * (2 * max_abs_value(subvectors, self.entries)) ** 2
                < 2**63
                else object
            )
            residuals = subvectors.astype(dtype) - self.entries[
                np.arange(positions), codes
            ].astype(dtype)
            packed = to_binary_array(
                codes.astype(np.uint8).ravel(), np.arange(len(codes) + 1) * positions
            )
            errors = (residuals * residuals).sum(axis=(1, 2)).astype(np.int64)
            yield pa.record_batch(
                {"kept": chunk["kept"], "code": packed, "error": errors}
            )


class BucketedMembers:
    """Cluster assignments ``(position, entry, salt, x0, x1, ..., weight)``, stored in ``folder`` in ``owners`` buckets."""

    def __init__(
        self, spark: SparkSession, folder: str, positions: int, width: int, owners: int
    ):
        self.components = [f"x{i}" for i in range(width)]
        self.salts = math.ceil(GROUPS_PER_BUCKET * owners / positions)
        self.unsalted = ", ".join(
            [
                "position int, entry int",
                *(f"{x} long" for x in self.components),
                "weight long",
            ]
        )
        self.table = BucketedFolder(
            spark,
            folder,
            StructType.fromDDL(f"{self.unsalted}, salt int"),
            BUCKET_KEYS,
            owners,
        )

    def settle(self, vectors: DataFrame, codebooks: Codebooks) -> None:
        """Write the initial assignment of each subvector to its nearest centroid. This is the only full shuffle."""

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, subvectors, codes in codebooks.assigned(batches):
                positions = np.tile(np.arange(codes.shape[1]), len(codes))
                members = pa.table(
                    _build_member_columns(
                        positions, codes.ravel(), subvectors.reshape(codes.size, -1)
                    )
                )
                counts = members.group_by(
                    members.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.rename_columns({"count_all": "weight"}).to_batches()

        self._deliver(map_batches(vectors, assign_batches, self.unsalted))

    def migrate(self, codebooks: Codebooks) -> None:
        """Reassign only the members whose nearest centroid has changed."""
        components = self.components

        def compute_deltas(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                positions, old_codes, weights = (
                    batch[name].to_numpy() for name in ("position", "entry", "weight")
                )
                subvectors = np.column_stack(
                    [batch[name].to_numpy() for name in components]
                )
                new_codes = old_codes.copy()
                for position in np.unique(positions):
                    new_codes[positions == position] = codebooks.nearest(
                        position, subvectors[positions == position]
                    )
                changed = np.flatnonzero(new_codes != old_codes)
                for entries, sign in ((old_codes, -1), (new_codes, 1)):
                    members = _build_member_columns(
                        positions[changed], entries[changed], subvectors[changed]
                    )
                    yield pa.record_batch(members | {"weight": sign * weights[changed]})

        self._deliver(map_batches(self.members(), compute_deltas, self.unsalted))

    def members(self) -> DataFrame:
        """Return the current assignments, net of retractions. Bucketing avoids a shuffle here."""
        net_weights = (
            self.table.read()
            .groupBy(*BUCKET_KEYS, *self.components)
            .agg(F.sum("weight").alias("weight"))
        )
        return net_weights.where(F.col("weight") > 0)

    def totals(self) -> DataFrame:
        """Return each centroid's member count and component sums, aggregated per bucket and then across salts."""
        weighted_sums = (
            F.sum(F.col(x).cast("decimal(19, 0)") * F.col("weight")).alias(x)
            for x in self.components
        )
        partial_sums = (
            self.table.read()
            .groupBy(*BUCKET_KEYS)
            .agg(F.sum("weight").alias("weight"), *weighted_sums)
        )
        return partial_sums.groupBy("position", "entry").sum("weight", *self.components)

    def updated(self, codebooks: Codebooks) -> Codebooks:
        """Recompute each centroid as the floored mean of its members. Empty clusters keep their centroid."""
        entries = codebooks.entries.copy()
        for position, entry, count, *sums in self.totals().collect():
            if count:
                entries[position, entry] = [int(total) // count for total in sums]
        return Codebooks(entries)

    def _deliver(self, members: DataFrame) -> None:
        self.table.append(
            members.withColumn(
                "salt", F.pmod(F.xxhash64(*self.components), F.lit(self.salts))
            )
        )


def train_codebooks(
    vectors: DataFrame,
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> Codebooks:
    """Train codebooks with ``rounds`` iterations of Lloyd's algorithm over all vectors, as output by ``quantise``.

    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``positions``. Centroids are
    initialised from the vectors with the ``entries`` smallest ids, or from all vectors if there are fewer, so
    an empty input gives empty codebooks. Ties on id are broken by vector, and null ids sort last. Duplicate
    rows are counted once per occurrence. Null vectors and vectors with a null component are ignored, a
    component that overflows 64 bits raises an error, and no other column is read.
    """
    if positions < 1 or not 1 <= entries <= 256 or rounds < 0:
        raise ValueError(
            "positions must be positive, entries from 1 to 256, and rounds not negative."
        )
    spark = vectors.sparkSession
    valid_df = vectors.where(is_complete(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    with stored(valid_df) as stored_df, temporary_folder(spark, "members") as folder:
        n_vectors, max_length = stored_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        width = math.ceil((max_length or 1) / positions)
        check_model_size(positions * entries * width)
        seeds = (
            stored_df.orderBy(F.asc_nulls_last("id"), "vector")
            .limit(entries)
            .toArrow()["vector"]
        )
        codebooks = Codebooks(
            to_matrix(seeds, positions * width)
            .reshape(len(seeds), positions, width)
            .swapaxes(0, 1)
        )

        n_buckets = max(
            get_shuffle_partitions(spark),
            math.ceil(n_vectors * positions / MEMBERS_PER_BUCKET),
        )
        members = BucketedMembers(spark, folder, positions, width, n_buckets)
        for iteration in range(rounds if n_vectors else 0):
            if iteration:
                members.migrate(codebooks)
            else:
                members.settle(stored_df.select("vector"), codebooks)
            codebooks = members.updated(codebooks)
    return codebooks


def _build_member_columns(
    positions: np.ndarray, entries: np.ndarray, subvectors: np.ndarray
) -> dict[str, np.ndarray]:
    components = {
        f"x{i}": column for i, column in enumerate(subvectors.astype(np.int64).T)
    }
    return {
        "position": positions.astype(np.int32),
        "entry": entries.astype(np.int32),
    } | components
