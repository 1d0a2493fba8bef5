-- Invalid landed rows per UTC arrival hour and rule.
WITH d AS (SELECT DISTINCT * FROM count_deliveries),
r AS (
  SELECT date_trunc('hour', timezone('UTC', received_at)) AS received_hour, delivery_id, unnest([
    CASE WHEN project IS NULL OR subject IS NULL OR sample IS NULL THEN 'null_identifier' END,
    CASE WHEN sample_type IS NULL THEN 'null_sample_type' END,
    CASE WHEN coalesce(b_cell < 0, false) OR coalesce(cd8_t_cell < 0, false) OR coalesce(cd4_t_cell < 0, false)
              OR coalesce(nk_cell < 0, false) OR coalesce(monocyte < 0, false) THEN 'negative_count' END,
    CASE WHEN response IS NOT NULL AND response NOT IN ('yes', 'no') THEN 'bad_response' END]) AS rule
  FROM d
)
SELECT received_hour, rule, CAST(count(DISTINCT delivery_id) AS BIGINT) AS violations
FROM r WHERE rule IS NOT NULL GROUP BY ALL
