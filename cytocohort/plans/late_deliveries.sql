-- Landed rows received more than 30 days after collection.
SELECT DISTINCT delivery_id, sample, project, timezone('UTC', collected_at) AS collected_at,
       timezone('UTC', received_at) AS received_at,
       CAST(floor((epoch(received_at) - epoch(collected_at)) / 86400) AS BIGINT) AS lag_days
FROM count_deliveries
WHERE epoch(received_at) - epoch(collected_at) > 2592000
