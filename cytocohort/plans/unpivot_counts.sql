-- Five long rows per delivery, null counts kept.
WITH d AS (SELECT DISTINCT delivery_id, sample, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM count_deliveries)
SELECT delivery_id, sample, 'b_cell' AS population, b_cell AS count FROM d
UNION ALL SELECT delivery_id, sample, 'cd8_t_cell', cd8_t_cell FROM d
UNION ALL SELECT delivery_id, sample, 'cd4_t_cell', cd4_t_cell FROM d
UNION ALL SELECT delivery_id, sample, 'nk_cell', nk_cell FROM d
UNION ALL SELECT delivery_id, sample, 'monocyte', monocyte FROM d
