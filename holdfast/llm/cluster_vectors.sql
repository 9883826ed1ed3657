WITH RECURSIVE vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM {{finite_embeddings}}
    WHERE len(embedding) = 64
), rounds AS (
    SELECT 0 AS round, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, vector AS centroid
    FROM vectors
    QUALIFY cluster < 16
    UNION ALL (
        WITH assigned AS (
            SELECT cluster, vector
            FROM vectors, rounds
            QUALIFY row_number() OVER (
                PARTITION BY vec_id ORDER BY list_sum([(vector[i] - centroid[i]) ** 2 FOR i IN range(1, 65)]), cluster
            ) = 1
        ), components AS (
            SELECT cluster, i, floor(sum(vector[i]) / count(*))::BIGINT AS mean
            FROM assigned, range(1, 65) AS places(i)
            GROUP BY cluster, i
        ), means AS (
            SELECT cluster, list(mean ORDER BY i) AS mean FROM components GROUP BY cluster
        )
        SELECT round + 1, cluster, coalesce(mean, centroid) FROM rounds LEFT JOIN means USING (cluster) WHERE round < 3
    )
), finished AS (
    SELECT vec_id, cluster, centroid, list_sum([(vector[i] - centroid[i]) ** 2 FOR i IN range(1, 65)]) AS distance
    FROM vectors, rounds
    WHERE round = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id,
       cluster::INT AS cluster,
       distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM finished
