-- Subjects and samples whose landed rows carry two or more attribute tuples.
SELECT 'subjects' AS table_name, subject AS key_value, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM count_deliveries WHERE subject IS NOT NULL)
GROUP BY subject HAVING count(*) > 1
UNION ALL
SELECT 'samples', sample, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start FROM count_deliveries WHERE sample IS NOT NULL)
GROUP BY sample HAVING count(*) > 1
