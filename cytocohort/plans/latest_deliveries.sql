-- The latest received landed row of each sample (ties to the larger delivery id).
SELECT delivery_id, batch_file, timezone('UTC', received_at) AS received_at,
       timezone('UTC', collected_at) AS collected_at, project, subject, condition, age, sex, treatment, response,
       sample, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY received_at DESC, delivery_id DESC) AS rn
      FROM count_deliveries WHERE sample IS NOT NULL)
WHERE rn = 1
