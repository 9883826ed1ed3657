-- What each term of the stored model adds to each request.
WITH records AS (SELECT DISTINCT * FROM scoring_requests),
inputs AS (
    SELECT request_id, category, gender, device, payment_method,
           MAP {'age': age, 'purchase_amount': purchase_amount, 'quantity': quantity, 'rating': rating,
                'review_length': review_length, 'days_since_last_purchase': days_since_last_purchase,
                'total_past_purchases': total_past_purchases, 'returns': returns, 'discount_used': discount_used,
                'is_member': is_member, 'spend_per_item': spend_per_item, 'return_rate': return_rate,
                'is_high_spender': is_high_spender, 'is_inactive': is_inactive, 'is_low_rating': is_low_rating,
                'is_frequent_buyer': is_frequent_buyer, 'is_high_returner': is_high_returner,
                'engagement_score': engagement_score, 'purchase_year': purchase_year,
                'purchase_month': purchase_month, 'purchase_day': purchase_day, 'log_purchase': log_purchase} AS numbers,
           MAP {'category': category, 'gender': gender, 'device': device, 'payment_method': payment_method} AS texts
    FROM {{derived_features}}
)
SELECT request_id, input_name,
       coalesce(CASE WHEN input_name = 'intercept' THEN weight
                     WHEN match_value IS NULL THEN weight * numbers[input_name]
                     WHEN texts[input_name] = match_value THEN weight END, 0) AS term
FROM inputs LEFT JOIN model_weights ON true
