-- Delivery ids that landed more than once.
SELECT delivery_id, any_value(batch_file) AS batch_file, CAST(count(*) AS BIGINT) AS copies
FROM count_deliveries GROUP BY delivery_id HAVING count(*) >= 2
