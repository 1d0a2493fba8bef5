-- Delivery rows with a null project, subject or sample.
SELECT 'project' AS column_name, CAST(count(DISTINCT delivery_id) FILTER (WHERE project IS NULL) AS BIGINT) AS violations FROM count_deliveries
UNION ALL
SELECT 'subject', CAST(count(DISTINCT delivery_id) FILTER (WHERE subject IS NULL) AS BIGINT) FROM count_deliveries
UNION ALL
SELECT 'sample', CAST(count(DISTINCT delivery_id) FILTER (WHERE sample IS NULL) AS BIGINT) FROM count_deliveries
