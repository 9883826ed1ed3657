SELECT return_id, r.purchase_id, p.purchase_id IS NOT NULL AS matched, customer_id, category,
       ((epoch_us(returned_at) - epoch_us(purchased_at)) // 86400000000)::INTEGER AS days_to_return
FROM (SELECT DISTINCT * FROM return_log) r
LEFT JOIN (SELECT DISTINCT * FROM purchase_log) p
       ON p.purchase_id = r.purchase_id AND epoch_us(returned_at) - epoch_us(purchased_at) BETWEEN 0 AND 720 * 3600000000
