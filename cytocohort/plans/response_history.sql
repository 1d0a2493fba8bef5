-- Periods of one agreed response per assessed subject.
WITH v AS (
  SELECT DISTINCT assessment_id, subject, assessed_at, lower(trim(response)) AS value
  FROM response_assessments WHERE lower(trim(response)) IN ('yes', 'no')
), i AS (
  SELECT subject, assessed_at, min(value) AS value FROM v GROUP BY subject, assessed_at HAVING min(value) = max(value)
), s AS (
  SELECT *, lag(value) OVER (PARTITION BY subject ORDER BY assessed_at) AS prev FROM i
), starts AS (
  SELECT subject, value, assessed_at FROM s WHERE prev IS NULL OR prev <> value
)
SELECT subject, value AS response, timezone('UTC', assessed_at) AS valid_from,
       timezone('UTC', lead(assessed_at) OVER (PARTITION BY subject ORDER BY assessed_at)) AS valid_to
FROM starts
