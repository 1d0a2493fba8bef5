-- Landed counts below zero, one row per delivery and population.
SELECT DISTINCT delivery_id, sample, population, count
FROM (UNPIVOT (SELECT delivery_id, sample, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM count_deliveries)
      ON b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte INTO NAME population VALUE count)
WHERE count < 0
