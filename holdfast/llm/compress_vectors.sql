WITH RECURSIVE parts AS (
    SELECT vec_id, label, place,
           [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding[place * width + 1 : (place + 1) * width]] AS part
    FROM (SELECT *, len(embedding) // 16 AS width FROM {{finite_embeddings}}), range(16) AS places(place)
), rounds AS (
    SELECT 0 AS round, place, row_number() OVER (PARTITION BY place ORDER BY vec_id) - 1 AS entry, part AS centre
    FROM parts
    QUALIFY entry < 64
    UNION ALL (
        WITH assigned AS (
            SELECT place, entry, part
            FROM parts JOIN rounds USING (place)
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, place ORDER BY list_sum([(x - centre[i]) ** 2 FOR x, i IN part]), entry
            ) = 1
        ), components AS (
            SELECT place, entry, i, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT place, entry, unnest(part) AS x, generate_subscripts(part, 1) AS i FROM assigned)
            GROUP BY place, entry, i
        ), means AS (
            SELECT place, entry, list(mean ORDER BY i) AS mean FROM components GROUP BY place, entry
        )
        SELECT round + 1, place, entry, coalesce(mean, centre)
        FROM rounds LEFT JOIN means USING (place, entry)
        WHERE round < 2
    )
), codebooks AS (
    SELECT place, entry, centre FROM rounds WHERE round = 2
), coded_parts AS (
    SELECT vec_id, label, place, entry, list_sum([(x - centre[i]) ** 2 FOR x, i IN part]) AS distance
    FROM parts JOIN codebooks USING (place)
    QUALIFY row_number() OVER (PARTITION BY vec_id, place ORDER BY distance, entry) = 1
)
SELECT vec_id,
       string_agg(printf('%02x', entry), '' ORDER BY place) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY place, entry)) FROM codebooks)
           AS codebooks_sha256
FROM coded_parts
GROUP BY vec_id, label
