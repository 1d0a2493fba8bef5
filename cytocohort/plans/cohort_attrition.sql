-- Subjects and samples left after each cohort step in turn.
WITH a AS (
  SELECT s.sample, su.subject, su.condition, su.treatment, s.sample_type, s.time_from_treatment_start AS t
  FROM collected_samples s JOIN enrolled_subjects su ON s.subject = su.subject
)
SELECT CAST(1 AS BIGINT) AS step_order, 'stored' AS step, CAST(count(DISTINCT subject) AS BIGINT) AS subjects, CAST(count(DISTINCT sample) AS BIGINT) AS samples FROM a
UNION ALL SELECT 2, 'condition', count(DISTINCT subject), count(DISTINCT sample) FROM a WHERE condition = 'melanoma'
UNION ALL SELECT 3, 'treatment', count(DISTINCT subject), count(DISTINCT sample) FROM a WHERE condition = 'melanoma' AND treatment = 'miraclib'
UNION ALL SELECT 4, 'sample_type', count(DISTINCT subject), count(DISTINCT sample) FROM a
  WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
UNION ALL SELECT 5, 'baseline', count(DISTINCT subject), count(DISTINCT sample) FROM a
  WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC' AND t = 0
