-- Per delivered file: rows, invalid rows, repeated copies and whether it is clean.
WITH r AS (
  SELECT batch_file, delivery_id, max(received_at) AS received_at, count(*) AS copies,
         max(CASE WHEN project IS NULL OR subject IS NULL OR sample IS NULL OR sample_type IS NULL
                    OR coalesce(b_cell < 0 OR cd8_t_cell < 0 OR cd4_t_cell < 0 OR nk_cell < 0 OR monocyte < 0, false)
                    OR (response IS NOT NULL AND response NOT IN ('yes', 'no')) THEN 1 ELSE 0 END) AS invalid
  FROM count_deliveries GROUP BY batch_file, delivery_id
)
SELECT batch_file, timezone('UTC', max(received_at)) AS received_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(invalid) AS BIGINT) AS invalid_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       sum(invalid) = 0 AS clean
FROM r GROUP BY batch_file
