-- Rows, columns and distinct non-null projects, subjects and samples of the landing table.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(19 AS BIGINT) AS columns,
       CAST(count(DISTINCT project) AS BIGINT) AS projects,
       CAST(count(DISTINCT subject) AS BIGINT) AS subjects,
       CAST(count(DISTINCT sample) AS BIGINT) AS samples
FROM count_deliveries
