-- Samples and subjects per condition, treatment, sample type and timepoint.
SELECT su.condition, su.treatment, s.sample_type, s.time_from_treatment_start,
       CAST(count(DISTINCT s.sample) AS BIGINT) AS num_samples,
       CAST(count(DISTINCT su.subject) AS BIGINT) AS num_subjects
FROM collected_samples s JOIN enrolled_subjects su ON s.subject = su.subject
GROUP BY su.condition, su.treatment, s.sample_type, s.time_from_treatment_start
