-- Latest valid assessment of each assessed subject.
WITH v AS (
  SELECT DISTINCT assessment_id, subject, assessed_at, lower(trim(response)) AS value
  FROM response_assessments WHERE lower(trim(response)) IN ('yes', 'no')
), i AS (
  SELECT subject, assessed_at, CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM v GROUP BY subject, assessed_at
), last AS (
  SELECT subject, max(assessed_at) AS assessed_at FROM i GROUP BY subject
)
SELECT last.subject, timezone('UTC', last.assessed_at) AS assessed_at, i.value AS response,
       (SELECT CAST(count(DISTINCT assessment_id) AS BIGINT) FROM v WHERE v.subject = last.subject) AS assessments
FROM last JOIN i ON i.subject = last.subject AND i.assessed_at = last.assessed_at
