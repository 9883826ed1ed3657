SELECT customer_id,
       (3 * coalesce(days_since_last_purchase > 90, false)::INTEGER + 3 * coalesce(rating <= 2, false)::INTEGER
        + 2 * coalesce(returns > 5, false)::INTEGER + 2 * coalesce(total_past_purchases < 5, false)::INTEGER) / 10 AS risk,
       len(list_filter([days_since_last_purchase > 90, rating <= 2, returns > 5, total_past_purchases < 5],
                       lambda holds: holds))::INTEGER AS n_conditions
FROM customer_records
