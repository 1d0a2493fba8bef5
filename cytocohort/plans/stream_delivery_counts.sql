-- Rows and distinct samples per project and UTC arrival day.
SELECT project, CAST(timezone('UTC', received_at) AS DATE) AS received_day,
       CAST(count(DISTINCT delivery_id) AS BIGINT) AS rows, CAST(count(DISTINCT sample) AS BIGINT) AS samples
FROM count_deliveries GROUP BY project, CAST(timezone('UTC', received_at) AS DATE)
