WITH buyers AS (
    SELECT customer_id, min(last_purchase_date) + 91 <= horizon AS lapsed,
           least(min(last_purchase_date) + 91, horizon) - first_purchase_date AS tenure_days
    FROM {{purchase_pauses}}
    GROUP BY customer_id, first_purchase_date, horizon
), exits AS (
    SELECT is_member, tenure_days::INTEGER AS tenure_days,
           (sum(count(*)) OVER (PARTITION BY is_member ORDER BY tenure_days DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (lapsed) AS n_lapsed, count(*) FILTER (NOT lapsed) AS n_censored
    FROM buyers LEFT JOIN customer_records USING (customer_id)
    GROUP BY is_member, tenure_days
)
SELECT *, product(1 - n_lapsed / n_at_risk) OVER (PARTITION BY is_member ORDER BY tenure_days) AS survival
FROM exits
