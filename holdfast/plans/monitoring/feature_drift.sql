WITH both_sides AS (
    SELECT true AS is_base, * FROM customer_records
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_base, * FROM scoring_requests
), numbers AS (
    FROM (SELECT is_base, COLUMNS(['age', 'purchase_amount', 'quantity', 'rating', 'review_length', 'days_since_last_purchase',
                                   'total_past_purchases', 'returns', 'discount_used', 'is_member'])::DOUBLE
          FROM both_sides)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE is_base)))
), edges AS (
    SELECT column_name, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (SELECT column_name, list(x ORDER BY x) AS sorted FROM numbers WHERE is_base AND x IS NOT NULL GROUP BY ALL)
), binned AS (
    SELECT is_base, column_name,
           CASE WHEN x IS NOT NULL THEN len([e FOR e IN coalesce(edges, []) IF e < x])::VARCHAR END AS bin
    FROM numbers LEFT JOIN edges USING (column_name)
    UNION ALL
    SELECT is_base, unnest(['category', 'gender', 'device', 'payment_method']),
           unnest([category, gender, device, payment_method])
    FROM both_sides
), bins AS (
    SELECT column_name, count(*) FILTER (is_base) AS n_base, count(*) FILTER (NOT is_base) AS n_requests
    FROM binned
    GROUP BY column_name, bin
), shares AS (
    SELECT column_name,
           (n_base + 5e-1) / (sum(n_base) OVER c + 5e-1 * count(*) OVER c) AS base,
           (n_requests + 5e-1) / (sum(n_requests) OVER c + 5e-1 * count(*) OVER c) AS request
    FROM bins
    WINDOW c AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS n_bins, sum((request - base) * ln(request / base)) AS psi
FROM shares
GROUP BY column_name
