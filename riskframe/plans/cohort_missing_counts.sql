SELECT 'participant_id' AS column_name, CAST(count_if("participant_id" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'male' AS column_name, CAST(count_if("male" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'age' AS column_name, CAST(count_if("age" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'education' AS column_name, CAST(count_if("education" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("education" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'currentSmoker' AS column_name, CAST(count_if("currentSmoker" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'cigsPerDay' AS column_name, CAST(count_if("cigsPerDay" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("cigsPerDay" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'BPMeds' AS column_name, CAST(count_if("BPMeds" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("BPMeds" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'prevalentStroke' AS column_name, CAST(count_if("prevalentStroke" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'prevalentHyp' AS column_name, CAST(count_if("prevalentHyp" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'diabetes' AS column_name, CAST(count_if("diabetes" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'totChol' AS column_name, CAST(count_if("totChol" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("totChol" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'sysBP' AS column_name, CAST(count_if("sysBP" IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan("sysBP")) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'diaBP' AS column_name, CAST(count_if("diaBP" IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan("diaBP")) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'BMI' AS column_name, CAST(count_if("BMI" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("BMI" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'heartRate' AS column_name, CAST(count_if("heartRate" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("heartRate" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'glucose' AS column_name, CAST(count_if("glucose" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("glucose" = 'NA') AS BIGINT) AS n_sentinel FROM cohort_exams
UNION ALL
SELECT 'TenYearCHD' AS column_name, CAST(count_if("TenYearCHD" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM cohort_exams
