-- Stored subjects with the response of their latest agreed assessment.
WITH v AS (
  SELECT DISTINCT assessment_id, subject, assessed_at, lower(trim(response)) AS value
  FROM response_assessments WHERE lower(trim(response)) IN ('yes', 'no')
), i AS (
  SELECT subject, assessed_at, CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM v GROUP BY subject, assessed_at
), latest AS (
  SELECT subject, arg_max_null(value, assessed_at) AS value FROM i GROUP BY subject
)
SELECT su.subject, su.project, su.condition, su.age, su.sex, su.treatment,
       coalesce(latest.value, su.response) AS response
FROM enrolled_subjects su LEFT JOIN latest ON latest.subject = su.subject
