-- Wide layout rebuilt from the normalised tables, one row per stored sample with a stored subject.
SELECT su.project, su.subject, su.condition, su.age, su.sex, su.treatment, su.response,
       s.sample, s.sample_type, s.time_from_treatment_start,
       max(c.count) FILTER (WHERE c.population = 'b_cell') AS b_cell,
       max(c.count) FILTER (WHERE c.population = 'cd8_t_cell') AS cd8_t_cell,
       max(c.count) FILTER (WHERE c.population = 'cd4_t_cell') AS cd4_t_cell,
       max(c.count) FILTER (WHERE c.population = 'nk_cell') AS nk_cell,
       max(c.count) FILTER (WHERE c.population = 'monocyte') AS monocyte
FROM collected_samples s JOIN enrolled_subjects su ON s.subject = su.subject
LEFT JOIN population_counts c ON c.sample = s.sample
GROUP BY ALL
