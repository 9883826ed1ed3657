"""Integer k-means with the equal-average equal-variance nearest-neighbour search (Baek, Jeon and Sung, 1997).

Let m be the mean of a vector's w components, and v the norm of the mean-centred vector. The squared
distance between two vectors then has the lower bound w (m - m')^2 + (v - v')^2. Centroids are sorted by m
and scanned outward from the query vector's mean. The scan stops once the first term alone exceeds the best
distance so far, a centroid is pruned if the full bound does, and the rest are compared by exact integer
distance. Each iteration processes the vectors within their partitions and shuffles only partial sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import stored
from holdfast.llm.vectors import (
    check_model_size,
    is_complete,
    max_abs_value,
    iter_matrices,
    to_matrix,
)
from holdfast.llm.workers import map_batches
from holdfast.sources.local import create_local_df

# Deviations are square roots. Apply this relative tolerance to their difference so rounding never prunes a valid candidate.
ROUNDING_TOLERANCE = 1e-9


class NearestCentroids(NamedTuple):
    """Per-vector search results: nearest cluster, squared distance and number of exact distance computations."""

    clusters: np.ndarray
    distances: np.ndarray
    compared: np.ndarray


@dataclass(frozen=True)
class Centroids:
    """A k-means model. Row ``i`` of ``vectors`` is the centroid of cluster ``i``."""

    vectors: np.ndarray

    @classmethod
    def from_rows(cls, df: DataFrame) -> "Centroids":
        """Load centroids from a DataFrame produced by ``as_rows``."""
        vectors = df.toArrow().sort_by("cluster")["centroid"]
        return cls(to_matrix(vectors, len(vectors[0]) if len(vectors) else 1))

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as ``(cluster, centroid)`` rows. Raises if a component overflows 64 bits."""
        return create_local_df(
            spark, enumerate(self.vectors.tolist()), "cluster int, centroid array<long>"
        )

    def assign(
        self,
        vectors: DataFrame,
        keep_cols: Sequence[str] = ("vec_id",),
        vector_col: str = "vector",
    ) -> DataFrame:
        """Return ``keep_cols``, the nearest ``cluster`` and its squared ``distance`` for each row, without a shuffle.

        Ties go to the lowest cluster id. Duplicate rows and rows with a null id are all assigned. Vectors
        that are null, contain a null or differ in dimension from the centroids are dropped. An empty input
        or a model without centroids yields no rows. Other columns are not read, so their names cannot
        collide. A distance that overflows 64 bits raises an error.
        """
        valid_df = _filter_valid_vectors(
            vectors, vector_col, self.vectors.shape[1]
        ).where(F.lit(len(self.vectors) > 0))
        valid_df = valid_df.select(
            F.struct(*keep_cols).alias("kept"), F.col(vector_col).alias("vector")
        )
        schema = f"kept {valid_df.schema['kept'].dataType.simpleString()}, cluster int, distance long"
        return map_batches(valid_df, self._assign_batches, schema).select(
            "kept.*", "cluster", "distance"
        )

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each vector's nearest centroid. Each vectorized step advances all active searches by one candidate.

        Both sides of each inequality are scaled by the dimension so that the means are integers.
        """
        k, dimensions = self.vectors.shape
        dtype = (
            np.int64
            if (2 * dimensions * max_abs_value(vectors, self.vectors)) ** 2 < 2**63
            else object
        )
        vectors = vectors.astype(dtype)
        centroids = self.vectors.astype(dtype)
        order = np.argsort(centroids.sum(axis=1), kind="stable")
        sums, deviations = _scaled_moments(vectors)
        centroid_sums, centroid_deviations = _scaled_moments(centroids[order])

        result = NearestCentroids(
            np.full(len(vectors), k),
            np.zeros(len(vectors), dtype),
            np.zeros(len(vectors), np.int64),
        )
        active = np.arange(len(vectors))
        upper = np.searchsorted(centroid_sums, sums)
        for step in range(k):
            lower = upper - step - 1
            upper_gap = centroid_sums[np.minimum(upper, k - 1)] - sums[active]
            lower_gap = sums[active] - centroid_sums[lower]
            use_upper = (lower < 0) | ((upper < k) & (upper_gap <= lower_gap))
            slack = (
                dimensions * result.distances[active]
                - np.where(use_upper, upper_gap, lower_gap) ** 2
            )
            is_active = (slack >= 0) | (step == 0)
            positions = np.where(use_upper, upper, lower)[is_active]
            upper = (upper + use_upper)[is_active]
            active = active[is_active]
            slack = slack[is_active]
            if not len(active):
                break
            vector_dev = deviations[active]
            centroid_dev = centroid_deviations[positions]
            deviation_gaps = np.maximum(
                np.abs(vector_dev - centroid_dev)
                - ROUNDING_TOLERANCE * (vector_dev + centroid_dev),
                0,
            )
            is_candidate = (deviation_gaps**2 <= slack) | (step == 0)
            _update_nearest(
                vectors,
                centroids,
                active[is_candidate],
                order[positions[is_candidate]],
                result,
            )
        return result

    def moved(self, vectors: DataFrame) -> "Centroids":
        """Run one Lloyd iteration, setting each centroid to its cluster's floored mean. Empty clusters are unchanged."""
        partial_sums = map_batches(
            vectors,
            self._sum_batches,
            "cluster int, n long, sums array<decimal(38, 0)>",
        )
        sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(self.vectors.shape[1])))
        updated = self.vectors.astype(object)
        for cluster, n, totals in (
            partial_sums.groupBy("cluster").agg(F.sum("n"), sums).collect()
        ):
            updated[cluster] = [int(total) // n for total in totals]
        return Centroids(
            updated.astype(np.int64) if max_abs_value(updated) < 2**63 else updated
        )

    def _assign_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in iter_matrices(batches, "vector", self.vectors.shape[1]):
            clusters, distances, _ = self.nearest(matrix)
            columns = {
                "cluster": clusters.astype(np.int32),
                "distance": distances.astype(np.int64),
            }
            yield pa.record_batch({"kept": chunk["kept"]} | columns)

    def _sum_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a partition into one row of count and component sums per non-empty cluster."""
        counts = np.zeros(len(self.vectors), np.int64)
        sums = np.zeros(self.vectors.shape, object)
        for _, matrix in iter_matrices(batches, "vector", self.vectors.shape[1]):
            clusters = self.nearest(matrix).clusters
            order = np.argsort(clusters)
            cluster_ids, starts, sizes = np.unique(
                clusters[order], return_index=True, return_counts=True
            )
            dtype = np.int64 if len(matrix) * max_abs_value(matrix) < 2**63 else object
            sums[cluster_ids] += np.add.reduceat(
                matrix[order].astype(dtype), starts
            ).astype(object)
            counts[cluster_ids] += sizes
        cluster_ids = np.flatnonzero(counts)
        totals = pa.array(sums[cluster_ids].tolist(), pa.list_(pa.decimal128(38, 0)))
        yield pa.record_batch(
            {
                "cluster": cluster_ids.astype(np.int32),
                "n": counts[cluster_ids],
                "sums": totals,
            }
        )


def fit_centroids(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> Centroids:
    """Fit centroids with ``rounds`` iterations of Lloyd's algorithm over all vectors, as produced by ``quantise``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, or all vectors
    if there are fewer, so an empty input yields no centroids. Ties on id are broken by vector, and null ids
    sort last. Duplicate rows count once per occurrence. Vectors that are null, contain a null or do not
    have ``dimensions`` components are ignored. No other column is read.
    """
    if k < 1 or dimensions < 1 or rounds < 0:
        raise ValueError(
            "k and dimensions must be positive, and rounds must not be negative."
        )
    check_model_size(k * dimensions)
    valid_df = _filter_valid_vectors(vectors, vector_col, dimensions).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    with stored(valid_df) as persisted_df:
        initial_vectors = (
            persisted_df.orderBy(sample_hash.asc_nulls_last(), "vector")
            .limit(k)
            .toArrow()
        )
        centroids = Centroids(to_matrix(initial_vectors["vector"], dimensions))
        for _ in range(rounds if len(initial_vectors) else 0):
            centroids = centroids.moved(persisted_df.select("vector"))
    return centroids


def _filter_valid_vectors(
    vectors: DataFrame, vector_col: str, dimensions: int
) -> DataFrame:
    return vectors.where(is_complete(vector_col) & (F.size(vector_col) == dimensions))


def _scaled_moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's mean scaled by the dimension, and its deviation scaled by the dimension's square root."""
    sums = vectors.sum(axis=1)
    return sums, np.sqrt(
        (vectors.shape[1] * (vectors * vectors).sum(axis=1) - sums * sums).astype(
            np.float64
        )
    )


def _update_nearest(
    vectors: np.ndarray,
    centroids: np.ndarray,
    rows: np.ndarray,
    candidates: np.ndarray,
    result: NearestCentroids,
) -> None:
    """Compute each row's exact distance to its candidate centroid, and update ``result`` in place if it is the best so far."""
    differences = vectors[rows] - centroids[candidates]
    distances = (differences * differences).sum(axis=1)
    best = result.distances[rows]
    is_better = (
        (result.compared[rows] == 0)
        | (distances < best)
        | ((distances == best) & (candidates < result.clusters[rows]))
    )
    result.clusters[rows[is_better]], result.distances[rows[is_better]] = (
        candidates[is_better],
        distances[is_better],
    )
    result.compared[rows] += 1
