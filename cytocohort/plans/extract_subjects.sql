-- Distinct landed subject attribute tuples.
SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM count_deliveries WHERE subject IS NOT NULL
