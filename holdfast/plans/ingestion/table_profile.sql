WITH counts AS (
    SELECT count(*) AS n_rows,
           [
               ('customer_id', 'string', count(customer_id), count(DISTINCT customer_id)),
               ('age', 'int', count(age), count(DISTINCT age)),
               ('gender', 'string', count(gender), count(DISTINCT gender)),
               ('category', 'string', count(category), count(DISTINCT category)),
               ('purchase_amount', 'double', count(purchase_amount), count(DISTINCT purchase_amount)),
               ('quantity', 'int', count(quantity), count(DISTINCT quantity)),
               ('rating', 'int', count(rating), count(DISTINCT rating)),
               ('review_length', 'int', count(review_length), count(DISTINCT review_length)),
               ('days_since_last_purchase', 'int', count(days_since_last_purchase), count(DISTINCT days_since_last_purchase)),
               ('total_past_purchases', 'int', count(total_past_purchases), count(DISTINCT total_past_purchases)),
               ('returns', 'int', count(returns), count(DISTINCT returns)),
               ('discount_used', 'int', count(discount_used), count(DISTINCT discount_used)),
               ('payment_method', 'string', count(payment_method), count(DISTINCT payment_method)),
               ('device', 'string', count(device), count(DISTINCT device)),
               ('is_member', 'int', count(is_member), count(DISTINCT is_member)),
               ('purchase_date', 'date', count(purchase_date), count(DISTINCT purchase_date)),
               ('churned', 'int', count(churned), count(DISTINCT churned))
           ] AS found
    FROM customer_records
), listed AS (SELECT n_rows, generate_subscripts(found, 1) AS position, unnest(found) AS c FROM counts)
SELECT position::INTEGER AS position, c[1] AS column_name, c[2] AS data_type, n_rows, 17 AS n_columns,
       n_rows - c[3] AS n_null, c[4] AS n_distinct
FROM listed
