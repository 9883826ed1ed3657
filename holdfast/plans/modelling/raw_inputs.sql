-- The rows of a relation named records, with their unscaled inputs under the customers' codes.
WITH codes AS {{index_categories}},
unseen AS (SELECT map_from_entries(list((column_name, n))) AS code
           FROM (SELECT column_name, count(*) AS n FROM codes GROUP BY ALL))
SELECT r.*,
       [age, purchase_amount, quantity, rating, review_length, days_since_last_purchase,
        total_past_purchases, returns, discount_used, is_member,
        spend_per_item, return_rate, is_high_spender, is_inactive, is_low_rating, is_frequent_buyer,
        is_high_returner, engagement_score, purchase_month, purchase_day, log_purchase,
        coalesce(c.value_index, code['category']), coalesce(g.value_index, code['gender']),
        coalesce(d.value_index, code['device']), coalesce(p.value_index, code['payment_method'])]::DOUBLE[] AS features_raw,
       (4 - list_count([c.value_index, g.value_index, d.value_index, p.value_index]))::INTEGER AS n_unseen
FROM unseen, {{derived_features}} r
LEFT JOIN codes c ON c.column_name = 'category' AND c.text_value = r.category
LEFT JOIN codes g ON g.column_name = 'gender' AND g.text_value = r.gender
LEFT JOIN codes d ON d.column_name = 'device' AND d.text_value = r.device
LEFT JOIN codes p ON p.column_name = 'payment_method' AND p.text_value = r.payment_method
