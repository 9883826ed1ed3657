-- The rows of a relation named records, with the twelve features. Going through text makes
-- rounding act on a double's shortest decimal form.
SELECT *,
       round((purchase_amount / nullif(quantity, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS spend_per_item,
       round((returns / nullif(total_past_purchases::DOUBLE + 1, 0))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS return_rate,
       coalesce(purchase_amount > 100, false)::INTEGER AS is_high_spender,
       coalesce(days_since_last_purchase > 90, false)::INTEGER AS is_inactive,
       coalesce(rating <= 2, false)::INTEGER AS is_low_rating,
       coalesce(total_past_purchases > 20, false)::INTEGER AS is_frequent_buyer,
       coalesce(returns > 5, false)::INTEGER AS is_high_returner,
       round((3e-1 * total_past_purchases + 3e-1 * rating + 1e-2 * (365 - days_since_last_purchase::DOUBLE)
              + 1e-2 * review_length - 5e-1 * returns)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS engagement_score,
       year(purchase_date)::INTEGER AS purchase_year,
       month(purchase_date)::INTEGER AS purchase_month,
       (dayofweek(purchase_date) + 1)::INTEGER AS purchase_day,
       round((ln(CASE WHEN purchase_amount + 1 > 0 THEN purchase_amount + 1 END))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS log_purchase
FROM records
