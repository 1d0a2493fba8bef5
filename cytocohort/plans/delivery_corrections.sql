-- Samples delivered with two or more distinct count tuples.
SELECT sample, CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) AS BIGINT) AS versions,
       timezone('UTC', min(received_at)) AS first_received, timezone('UTC', max(received_at)) AS last_received
FROM count_deliveries WHERE sample IS NOT NULL
GROUP BY sample HAVING count(DISTINCT (b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)) >= 2
