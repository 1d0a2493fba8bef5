-- Stored tables with the latest valid deliveries upserted.
WITH v AS (
  SELECT DISTINCT * FROM count_deliveries
  WHERE project IS NOT NULL AND subject IS NOT NULL AND sample IS NOT NULL AND sample_type IS NOT NULL
    AND coalesce(b_cell >= 0, true) AND coalesce(cd8_t_cell >= 0, true) AND coalesce(cd4_t_cell >= 0, true)
    AND coalesce(nk_cell >= 0, true) AND coalesce(monocyte >= 0, true)
    AND (response IS NULL OR response IN ('yes', 'no'))
    
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY received_at DESC, delivery_id DESC) AS rn FROM v) WHERE rn = 1
), ws AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY received_at DESC, delivery_id DESC) AS rn2 FROM w) WHERE rn2 = 1
), wl AS (
  SELECT sample, 'b_cell' AS population, b_cell AS count FROM w
  UNION ALL SELECT sample, 'cd8_t_cell', cd8_t_cell FROM w
  UNION ALL SELECT sample, 'cd4_t_cell', cd4_t_cell FROM w
  UNION ALL SELECT sample, 'nk_cell', nk_cell FROM w
  UNION ALL SELECT sample, 'monocyte', monocyte FROM w
), subj AS (
  SELECT subject, project FROM enrolled_subjects WHERE subject NOT IN (SELECT subject FROM ws)
  UNION ALL SELECT subject, project FROM ws
), smp AS (
  SELECT sample, subject FROM collected_samples WHERE sample NOT IN (SELECT sample FROM w)
  UNION ALL SELECT sample, subject FROM w
), cnt AS (
  SELECT sample, population, count FROM population_counts WHERE sample NOT IN (SELECT sample FROM w)
  UNION ALL SELECT sample, population, count FROM wl
)
SELECT cnt.sample, smp.subject, subj.project, cnt.population, cnt.count
FROM cnt JOIN smp ON cnt.sample = smp.sample JOIN subj ON subj.subject = smp.subject
