-- Distinct landed sample attribute tuples.
SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start FROM count_deliveries WHERE sample IS NOT NULL
