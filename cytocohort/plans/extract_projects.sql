-- Distinct non-null landed project names.
SELECT DISTINCT project FROM count_deliveries WHERE project IS NOT NULL
