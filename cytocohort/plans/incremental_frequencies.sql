-- Percentages of each winning delivered sample from its own counts.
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
), t AS (
  SELECT sample, CASE WHEN b_cell IS NULL AND cd8_t_cell IS NULL AND cd4_t_cell IS NULL AND nk_cell IS NULL AND monocyte IS NULL
                 THEN NULL ELSE coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0)
                               + coalesce(nk_cell, 0) + coalesce(monocyte, 0) END AS total_count
  FROM w
)
SELECT wl.sample, wl.population, wl.count, t.total_count,
       CASE WHEN wl.count IS NOT NULL AND t.total_count > 0
            THEN ((20000 * wl.count + t.total_count) // (2 * t.total_count))::DOUBLE / 100 END AS percentage
FROM wl JOIN t USING (sample)
