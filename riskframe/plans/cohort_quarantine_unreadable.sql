SELECT participant_id, column_name, value FROM (SELECT participant_id, 'education' AS column_name, "education" AS value FROM cohort_exams
UNION ALL
SELECT participant_id, 'cigsPerDay' AS column_name, "cigsPerDay" AS value FROM cohort_exams
UNION ALL
SELECT participant_id, 'BPMeds' AS column_name, "BPMeds" AS value FROM cohort_exams
UNION ALL
SELECT participant_id, 'totChol' AS column_name, "totChol" AS value FROM cohort_exams
UNION ALL
SELECT participant_id, 'BMI' AS column_name, "BMI" AS value FROM cohort_exams
UNION ALL
SELECT participant_id, 'heartRate' AS column_name, "heartRate" AS value FROM cohort_exams
UNION ALL
SELECT participant_id, 'glucose' AS column_name, "glucose" AS value FROM cohort_exams) x WHERE value IS NOT NULL AND value <> 'NA' AND (CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) IS NULL
