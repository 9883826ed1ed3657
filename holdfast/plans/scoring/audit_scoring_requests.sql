WITH requests AS MATERIALIZED (
    SELECT DISTINCT * FROM scoring_requests
), versions AS (
    SELECT *, false AS is_deleted FROM customer_records
    UNION ALL BY NAME
    SELECT * FROM customer_updates
), known AS MATERIALIZED (
    SELECT request_id, versions.*
    FROM requests JOIN versions ON versions.customer_id = requests.customer_id
    WHERE update_id IS NULL OR (changed_at <= requested_at AND received_at <= requested_at)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), request_scores AS (
    SELECT request_id, probability AS request_probability FROM {{score_with_stored_model}}
), record_scores AS (
    WITH scoring_requests AS (SELECT * FROM known WHERE NOT is_deleted)
    SELECT request_id, probability AS record_probability FROM {{score_with_stored_model}}
)
SELECT request_id,
       r.customer_id,
       CASE WHEN is_deleted THEN 'deleted' WHEN NOT is_deleted THEN 'found' ELSE 'unknown' END AS status,
       update_id,
       CASE WHEN NOT is_deleted THEN [entry.key FOR entry IN map_entries(MAP {
           'age': r.age IS DISTINCT FROM k.age,
           'gender': r.gender IS DISTINCT FROM k.gender,
           'category': r.category IS DISTINCT FROM k.category,
           'purchase_amount': r.purchase_amount IS DISTINCT FROM k.purchase_amount,
           'quantity': r.quantity IS DISTINCT FROM k.quantity,
           'rating': r.rating IS DISTINCT FROM k.rating,
           'review_length': r.review_length IS DISTINCT FROM k.review_length,
           'days_since_last_purchase': r.days_since_last_purchase IS DISTINCT FROM k.days_since_last_purchase,
           'total_past_purchases': r.total_past_purchases IS DISTINCT FROM k.total_past_purchases,
           'returns': r.returns IS DISTINCT FROM k.returns,
           'discount_used': r.discount_used IS DISTINCT FROM k.discount_used,
           'payment_method': r.payment_method IS DISTINCT FROM k.payment_method,
           'device': r.device IS DISTINCT FROM k.device,
           'is_member': r.is_member IS DISTINCT FROM k.is_member,
           'purchase_date': r.purchase_date IS DISTINCT FROM k.purchase_date
       }) IF entry.value] END AS differing,
       request_probability,
       record_probability
FROM requests AS r
LEFT JOIN known AS k USING (request_id)
LEFT JOIN request_scores USING (request_id)
LEFT JOIN record_scores USING (request_id)
