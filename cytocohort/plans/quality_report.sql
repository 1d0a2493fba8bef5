-- Violations per load rule over the landed rows.
WITH d AS (SELECT DISTINCT * FROM count_deliveries),
dup AS (
  SELECT coalesce(sum(n), 0) AS n FROM (
    SELECT count(DISTINCT delivery_id) AS n FROM d WHERE sample IS NOT NULL GROUP BY sample HAVING count(DISTINCT delivery_id) > 1)
),
conf AS (
  SELECT count(*) AS n FROM (
    SELECT subject FROM (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM d WHERE subject IS NOT NULL)
    GROUP BY subject HAVING count(*) > 1)
)
SELECT 'null_project' AS rule, 'count_deliveries' AS table_name, 'project' AS column_name,
       CAST(count(*) FILTER (WHERE project IS NULL) AS BIGINT) AS violations FROM d
UNION ALL SELECT 'null_subject', 'count_deliveries', 'subject', count(*) FILTER (WHERE subject IS NULL) FROM d
UNION ALL SELECT 'null_sample', 'count_deliveries', 'sample', count(*) FILTER (WHERE sample IS NULL) FROM d
UNION ALL SELECT 'null_sample_type', 'count_deliveries', 'sample_type', count(*) FILTER (WHERE sample_type IS NULL) FROM d
UNION ALL SELECT 'negative_count', 'count_deliveries', NULL,
       count(*) FILTER (WHERE b_cell < 0 OR cd8_t_cell < 0 OR cd4_t_cell < 0 OR nk_cell < 0 OR monocyte < 0) FROM d
UNION ALL SELECT 'bad_response', 'count_deliveries', 'response',
       count(*) FILTER (WHERE response IS NOT NULL AND response NOT IN ('yes', 'no')) FROM d
UNION ALL SELECT 'duplicate_sample', 'count_deliveries', 'sample', CAST(n AS BIGINT) FROM dup
UNION ALL SELECT 'subject_conflict', 'count_deliveries', 'subject', CAST(n AS BIGINT) FROM conf
UNION ALL SELECT 'unknown_project', 'count_deliveries', 'project',
       count(*) FILTER (WHERE project IS NOT NULL AND project NOT IN (SELECT project FROM trial_projects)) FROM d
