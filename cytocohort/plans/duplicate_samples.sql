-- Sample ids held by two or more delivery rows.
SELECT sample, CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries,
       timezone('UTC', min(received_at)) AS first_received, timezone('UTC', max(received_at)) AS last_received
FROM count_deliveries WHERE sample IS NOT NULL
GROUP BY sample HAVING count(DISTINCT delivery_id) > 1
