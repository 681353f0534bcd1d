SELECT 'male' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN "male" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN "male" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN "male" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN "male" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN "male" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'age' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN "age" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN "age" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN "age" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN "age" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN "age" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'education' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("education" AS DOUBLE)) THEN "education" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("education" AS DOUBLE)) THEN "education" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("education" AS DOUBLE)) THEN "education" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("education" AS DOUBLE)) THEN "education" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("education" AS DOUBLE)) THEN "education" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'currentSmoker' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("currentSmoker" AS DOUBLE)) THEN "currentSmoker" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("currentSmoker" AS DOUBLE)) THEN "currentSmoker" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("currentSmoker" AS DOUBLE)) THEN "currentSmoker" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("currentSmoker" AS DOUBLE)) THEN "currentSmoker" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("currentSmoker" AS DOUBLE)) THEN "currentSmoker" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'cigsPerDay' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("cigsPerDay" AS DOUBLE)) THEN "cigsPerDay" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("cigsPerDay" AS DOUBLE)) THEN "cigsPerDay" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("cigsPerDay" AS DOUBLE)) THEN "cigsPerDay" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("cigsPerDay" AS DOUBLE)) THEN "cigsPerDay" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("cigsPerDay" AS DOUBLE)) THEN "cigsPerDay" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'BPMeds' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("BPMeds" AS DOUBLE)) THEN "BPMeds" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("BPMeds" AS DOUBLE)) THEN "BPMeds" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("BPMeds" AS DOUBLE)) THEN "BPMeds" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("BPMeds" AS DOUBLE)) THEN "BPMeds" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("BPMeds" AS DOUBLE)) THEN "BPMeds" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'prevalentStroke' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("prevalentStroke" AS DOUBLE)) THEN "prevalentStroke" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("prevalentStroke" AS DOUBLE)) THEN "prevalentStroke" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("prevalentStroke" AS DOUBLE)) THEN "prevalentStroke" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("prevalentStroke" AS DOUBLE)) THEN "prevalentStroke" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("prevalentStroke" AS DOUBLE)) THEN "prevalentStroke" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'prevalentHyp' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("prevalentHyp" AS DOUBLE)) THEN "prevalentHyp" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("prevalentHyp" AS DOUBLE)) THEN "prevalentHyp" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("prevalentHyp" AS DOUBLE)) THEN "prevalentHyp" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("prevalentHyp" AS DOUBLE)) THEN "prevalentHyp" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("prevalentHyp" AS DOUBLE)) THEN "prevalentHyp" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'diabetes' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("diabetes" AS DOUBLE)) THEN "diabetes" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("diabetes" AS DOUBLE)) THEN "diabetes" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("diabetes" AS DOUBLE)) THEN "diabetes" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("diabetes" AS DOUBLE)) THEN "diabetes" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("diabetes" AS DOUBLE)) THEN "diabetes" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'totChol' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("totChol" AS DOUBLE)) THEN "totChol" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("totChol" AS DOUBLE)) THEN "totChol" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("totChol" AS DOUBLE)) THEN "totChol" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("totChol" AS DOUBLE)) THEN "totChol" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("totChol" AS DOUBLE)) THEN "totChol" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'sysBP' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN "sysBP" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN "sysBP" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN "sysBP" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN "sysBP" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN "sysBP" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'diaBP' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("diaBP" AS DOUBLE)) THEN "diaBP" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("diaBP" AS DOUBLE)) THEN "diaBP" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("diaBP" AS DOUBLE)) THEN "diaBP" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("diaBP" AS DOUBLE)) THEN "diaBP" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("diaBP" AS DOUBLE)) THEN "diaBP" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'BMI' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'heartRate' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("heartRate" AS DOUBLE)) THEN "heartRate" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("heartRate" AS DOUBLE)) THEN "heartRate" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("heartRate" AS DOUBLE)) THEN "heartRate" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("heartRate" AS DOUBLE)) THEN "heartRate" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("heartRate" AS DOUBLE)) THEN "heartRate" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'glucose' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("glucose" AS DOUBLE)) THEN "glucose" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("glucose" AS DOUBLE)) THEN "glucose" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("glucose" AS DOUBLE)) THEN "glucose" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("glucose" AS DOUBLE)) THEN "glucose" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("glucose" AS DOUBLE)) THEN "glucose" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
UNION ALL
SELECT 'TenYearCHD' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("TenYearCHD" AS DOUBLE)) THEN "TenYearCHD" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("TenYearCHD" AS DOUBLE)) THEN "TenYearCHD" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("TenYearCHD" AS DOUBLE)) THEN "TenYearCHD" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("TenYearCHD" AS DOUBLE)) THEN "TenYearCHD" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("TenYearCHD" AS DOUBLE)) THEN "TenYearCHD" END AS DOUBLE)) AS max FROM (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) k WHERE TRUE
