-- Stored samples with at least one null count, missing populations in panel order.
SELECT s.sample, s.subject,
       list_filter(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'],
                   lambda p: list_contains(list(c.population) FILTER (WHERE c.count IS NULL), p)) AS missing_populations,
       CAST(sum(c.count) AS BIGINT) AS total_count
FROM collected_samples s JOIN population_counts c ON c.sample = s.sample
GROUP BY s.sample, s.subject
HAVING count(*) FILTER (WHERE c.count IS NULL) > 0
