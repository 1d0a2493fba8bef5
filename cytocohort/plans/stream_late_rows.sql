-- Per project and UTC arrival month: rows, rows received over 30 days after collection, largest lag in days.
WITH d AS (SELECT DISTINCT * FROM count_deliveries)
SELECT project, CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS received_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch(received_at) - epoch(collected_at) > 2592000) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch(received_at) - epoch(collected_at)) / 86400)) AS BIGINT) AS max_lag_days
FROM d GROUP BY ALL
