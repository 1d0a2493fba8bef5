-- Stored subjects whose stored response differs from their latest agreed assessment.
WITH v AS (
  SELECT DISTINCT assessment_id, subject, assessed_at, lower(trim(response)) AS value
  FROM response_assessments WHERE lower(trim(response)) IN ('yes', 'no')
), i AS (
  SELECT subject, assessed_at, CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM v GROUP BY subject, assessed_at
), latest AS (
  SELECT subject, max(assessed_at) AS assessed_at, arg_max_null(value, assessed_at) AS value FROM i GROUP BY subject
)
SELECT su.subject, su.response AS stored_response, latest.value AS assessed_response,
       timezone('UTC', latest.assessed_at) AS assessed_at
FROM enrolled_subjects su JOIN latest ON latest.subject = su.subject
WHERE latest.value IS NOT NULL AND su.response IS DISTINCT FROM latest.value
