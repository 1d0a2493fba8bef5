-- Outcome of the all-or-nothing load: the first failing check, or loaded.
WITH d AS (SELECT * FROM count_deliveries),
checks AS (
  SELECT 1 AS ord, 'null_identifier' AS rule, 'project' AS col, (SELECT count(*) FROM d WHERE project IS NULL) AS n
  UNION ALL SELECT 2, 'null_identifier', 'subject', (SELECT count(*) FROM d WHERE subject IS NULL)
  UNION ALL SELECT 3, 'null_identifier', 'sample', (SELECT count(*) FROM d WHERE sample IS NULL)
  UNION ALL SELECT 4, 'duplicate_sample', 'sample', (SELECT count(*) FROM (SELECT sample FROM d WHERE sample IS NOT NULL GROUP BY sample HAVING count(*) > 1))
  UNION ALL SELECT 5, 'negative_count', 'b_cell', (SELECT count(*) FROM d WHERE b_cell < 0)
  UNION ALL SELECT 6, 'negative_count', 'cd8_t_cell', (SELECT count(*) FROM d WHERE cd8_t_cell < 0)
  UNION ALL SELECT 7, 'negative_count', 'cd4_t_cell', (SELECT count(*) FROM d WHERE cd4_t_cell < 0)
  UNION ALL SELECT 8, 'negative_count', 'nk_cell', (SELECT count(*) FROM d WHERE nk_cell < 0)
  UNION ALL SELECT 9, 'negative_count', 'monocyte', (SELECT count(*) FROM d WHERE monocyte < 0)
  UNION ALL SELECT 10, 'subject_key', 'subject', (SELECT count(*) FROM (SELECT subject FROM (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM d WHERE subject IS NOT NULL) GROUP BY subject HAVING count(*) > 1))
  UNION ALL SELECT 11, 'response_domain', 'response', (SELECT count(*) FROM d WHERE response IS NOT NULL AND response NOT IN ('yes', 'no'))
  UNION ALL SELECT 12, 'sample_type_null', 'sample_type', (SELECT count(*) FROM d WHERE sample_type IS NULL)
), first_fail AS (SELECT rule, col FROM checks WHERE n > 0 ORDER BY ord LIMIT 1)
SELECT 'rejected' AS outcome, rule, col AS "column" FROM first_fail
UNION ALL
SELECT 'loaded', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM first_fail)
