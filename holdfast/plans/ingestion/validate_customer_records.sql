WITH checks AS (
    SELECT customer_id, unnest([
        ('age', age IS NULL, age NOT BETWEEN 18 AND 74),
        ('gender', coalesce(regexp_full_match(gender, ' *'), true), false),
        ('category', coalesce(regexp_full_match(category, ' *'), true), false),
        ('purchase_amount', purchase_amount IS NULL, purchase_amount < 5),
        ('quantity', quantity IS NULL, quantity NOT BETWEEN 1 AND 9),
        ('rating', rating IS NULL, rating NOT BETWEEN 1 AND 5),
        ('review_length', review_length IS NULL, review_length NOT BETWEEN 10 AND 499),
        ('days_since_last_purchase', days_since_last_purchase IS NULL, days_since_last_purchase NOT BETWEEN 0 AND 364),
        ('total_past_purchases', total_past_purchases IS NULL, total_past_purchases NOT BETWEEN 0 AND 99),
        ('returns', returns IS NULL, returns NOT BETWEEN 0 AND 9),
        ('discount_used', discount_used IS NULL, discount_used NOT IN (0, 1)),
        ('payment_method', coalesce(regexp_full_match(payment_method, ' *'), true), false),
        ('device', coalesce(regexp_full_match(device, ' *'), true), false),
        ('is_member', is_member IS NULL, is_member NOT IN (0, 1)),
        ('purchase_date', purchase_date IS NULL, purchase_date NOT BETWEEN DATE '2020-01-01' AND DATE '2024-12-30'),
        ('churned', churned IS NULL, churned NOT IN (0, 1))
    ]) AS c
    FROM customer_records
)
SELECT customer_id, c[1] AS column_name, CASE WHEN c[2] THEN 'missing' ELSE 'out_of_range' END AS problem
FROM checks
WHERE c[2] OR c[3]
