SELECT snapshot_date, customer_id, churned,
       CASE WHEN churned IS NULL THEN 'open'
            WHEN snapshot_date = test_date THEN 'test'
            WHEN snapshot_date + 90 <= test_date THEN 'train'
            ELSE 'gap' END AS split
FROM (
    SELECT *, max(snapshot_date) FILTER (churned IS NOT NULL) OVER () AS test_date
    FROM {{churn_snapshots_from_purchases}}
)
