-- Landed projects missing from the catalogue; assessed subjects known nowhere.
SELECT 'delivery_project' AS link, project AS key_value, CAST(count(DISTINCT delivery_id) AS BIGINT) AS rows
FROM count_deliveries
WHERE project IS NOT NULL AND project NOT IN (SELECT project FROM trial_projects)
GROUP BY project
UNION ALL
SELECT 'assessment_subject', subject, CAST(count(DISTINCT assessment_id) AS BIGINT)
FROM response_assessments
WHERE subject IS NOT NULL
  AND subject NOT IN (SELECT subject FROM enrolled_subjects WHERE subject IS NOT NULL)
  AND subject NOT IN (SELECT subject FROM count_deliveries WHERE subject IS NOT NULL)
GROUP BY subject
