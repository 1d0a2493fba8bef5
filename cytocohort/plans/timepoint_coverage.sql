-- Stored subjects lacking day 0, 7 or 14.
WITH t AS (
  SELECT su.subject, su.project,
         coalesce(list_sort(list(DISTINCT s.time_from_treatment_start)
                   FILTER (WHERE s.time_from_treatment_start IS NOT NULL)), []::BIGINT[]) AS timepoints
  FROM enrolled_subjects su LEFT JOIN collected_samples s ON s.subject = su.subject
  GROUP BY su.subject, su.project
)
SELECT subject, project, timepoints,
       list_filter([0, 7, 14]::BIGINT[], lambda x: NOT list_contains(timepoints, x)) AS missing
FROM t
WHERE len(list_filter([0, 7, 14]::BIGINT[], lambda x: NOT list_contains(timepoints, x))) > 0
