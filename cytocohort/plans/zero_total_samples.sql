-- Stored samples whose counts sum to zero or to nothing.
SELECT s.sample, s.subject, CAST(sum(c.count) AS BIGINT) AS total_count,
       CAST(count(c.sample) - count(c.count) AS BIGINT) AS null_counts
FROM collected_samples s LEFT JOIN population_counts c ON c.sample = s.sample
GROUP BY s.sample, s.subject
HAVING coalesce(sum(c.count), 0) = 0
