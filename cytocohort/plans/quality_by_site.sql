-- Row-level load-rule violations per sending site and UTC arrival month.
WITH d AS (
  SELECT *, nullif(regexp_extract(batch_file, '(site-[^/]+)', 1), '') AS site,
         CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS received_month
  FROM count_deliveries
), r AS (
  SELECT site, received_month, delivery_id, unnest([
    CASE WHEN project IS NULL THEN 'null_project' END,
    CASE WHEN subject IS NULL THEN 'null_subject' END,
    CASE WHEN sample IS NULL THEN 'null_sample' END,
    CASE WHEN sample_type IS NULL THEN 'null_sample_type' END,
    CASE WHEN coalesce(b_cell < 0, false) OR coalesce(cd8_t_cell < 0, false) OR coalesce(cd4_t_cell < 0, false)
              OR coalesce(nk_cell < 0, false) OR coalesce(monocyte < 0, false) THEN 'negative_count' END,
    CASE WHEN response IS NOT NULL AND response NOT IN ('yes', 'no') THEN 'bad_response' END,
    CASE WHEN project IS NOT NULL AND project NOT IN (SELECT project FROM trial_projects) THEN 'unknown_project' END
  ]) AS rule
  FROM d
)
SELECT site, received_month, rule, CAST(count(DISTINCT delivery_id) AS BIGINT) AS violations
FROM r WHERE rule IS NOT NULL GROUP BY ALL
