-- Violations of the stored tables' keys, mandatory columns, domains, range and parent links.
SELECT 'primary_key' AS rule, 'subjects' AS table_name, 'subject' AS column_name,
       CAST((SELECT count(*) FROM (SELECT subject FROM enrolled_subjects GROUP BY subject HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'primary_key', 'samples', 'sample',
       (SELECT count(*) FROM (SELECT sample FROM collected_samples GROUP BY sample HAVING count(*) > 1))
UNION ALL SELECT 'primary_key', 'counts', 'sample,population',
       (SELECT count(*) FROM (SELECT sample, population FROM population_counts GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'not_null', 'subjects', 'project', (SELECT count(*) FROM enrolled_subjects WHERE project IS NULL)
UNION ALL SELECT 'not_null', 'samples', 'subject', (SELECT count(*) FROM collected_samples WHERE subject IS NULL)
UNION ALL SELECT 'not_null', 'samples', 'sample_type', (SELECT count(*) FROM collected_samples WHERE sample_type IS NULL)
UNION ALL SELECT 'not_null', 'counts', 'sample', (SELECT count(*) FROM population_counts WHERE sample IS NULL)
UNION ALL SELECT 'domain', 'subjects', 'response',
       (SELECT count(*) FROM enrolled_subjects WHERE response NOT IN ('yes', 'no'))
UNION ALL SELECT 'domain', 'counts', 'population',
       (SELECT count(*) FROM population_counts WHERE population NOT IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'))
UNION ALL SELECT 'range', 'counts', 'count', (SELECT count(*) FROM population_counts WHERE count < 0)
UNION ALL SELECT 'foreign_key', 'subjects', 'project',
       (SELECT count(*) FROM enrolled_subjects WHERE project IS NOT NULL AND project NOT IN (SELECT project FROM trial_projects))
UNION ALL SELECT 'foreign_key', 'samples', 'subject',
       (SELECT count(*) FROM collected_samples WHERE subject IS NOT NULL AND subject NOT IN (SELECT subject FROM enrolled_subjects WHERE subject IS NOT NULL))
UNION ALL SELECT 'foreign_key', 'counts', 'sample',
       (SELECT count(*) FROM population_counts WHERE sample IS NOT NULL AND sample NOT IN (SELECT sample FROM collected_samples WHERE sample IS NOT NULL))
