"""Behavioural customer segmentation using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.functions.columns import sum_columns
from holdfast.functions.draws import DEFAULT_SEED
from holdfast.operators.classifiers import VECTOR_COL, feature_vector, get_task_count
from holdfast.operators.preparation import Scaling
from holdfast.sources.local import create_local_df
from holdfast.sources.schemas import KEY, LABEL

# Clustering features. Segments are numbered by the first one, from most to least recently active.
BEHAVIOUR_FEATURES = (
    "days_since_last_purchase",
    "total_past_purchases",
    "rating",
    "returns",
    "log_amount",
)
SEGMENT_SCHEMA = (
    f"{KEY} string, segment int, distance double, segment_churn_rate double"
)

# Convergence tolerance in standard deviations. At this level, about 0.1% of rows would still change cluster.
CENTROID_TOLERANCE = 1e-3
MAX_ITERATIONS = 300


def assign_behavioural_segments(
    records: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each usable record's segment, its distance from the centroid, and the segment's churn rate."""
    features_df = records.withColumn("log_amount", F.log1p("purchase_amount"))
    scaling = Scaling.fit(features_df, BEHAVIOUR_FEATURES)
    if not scaling.n_rows:
        return create_local_df(records.sparkSession, [], SEGMENT_SCHEMA)
    points = features_df.select(KEY, LABEL, scaling.standardised().alias("features"))
    assignments = _assign_clusters(points, scaling.n_rows, k, seed)

    coordinates = [F.col("features")[axis] for axis in range(len(BEHAVIOUR_FEATURES))]
    cluster_stats = assignments.groupBy("cluster").agg(
        F.array(*map(F.avg, coordinates)).alias("mean"), F.avg(LABEL).alias("rate")
    )
    clusters = sorted(cluster_stats.collect(), key=lambda cluster: cluster.mean)

    def lookup_by_cluster(values: list) -> Column:
        cluster_map = F.map_from_arrays(
            F.lit([cluster.cluster for cluster in clusters]), F.lit(values)
        )
        return cluster_map[F.col("cluster")]

    offsets = [
        x - lookup_by_cluster([cluster.mean[axis] for cluster in clusters])
        for axis, x in enumerate(coordinates)
    ]
    return assignments.select(
        KEY,
        lookup_by_cluster(list(range(1, len(clusters) + 1))).alias("segment"),
        F.sqrt(sum_columns(offset * offset for offset in offsets)).alias("distance"),
        lookup_by_cluster([cluster.rate for cluster in clusters]).alias(
            "segment_churn_rate"
        ),
    )


def _assign_clusters(points: DataFrame, n_rows: int, k: int, seed: int) -> DataFrame:
    k_means = KMeans(
        featuresCol=VECTOR_COL,
        predictionCol="cluster",
        k=k,
        seed=seed,
        tol=CENTROID_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    vector = feature_vector(len(BEHAVIOUR_FEATURES))
    # Initial centroids are sampled by row position, so partition and sort by customer key for reproducibility.
    n_tasks = get_task_count(points.sparkSession, n_rows)
    sorted_points = (
        points.select(KEY, "features")
        .repartition(n_tasks, KEY)
        .sortWithinPartitions(KEY)
    )
    return k_means.fit(checkpoint(sorted_points).select(vector)).transform(
        points.select("*", vector)
    )
