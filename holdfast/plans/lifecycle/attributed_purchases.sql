SELECT DISTINCT *, make_timestamp(epoch_us(purchased_at))::DATE AS purchase_date
FROM purchase_log
WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
