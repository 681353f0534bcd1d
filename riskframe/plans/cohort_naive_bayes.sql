WITH kept AS (SELECT * FROM (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams) t WHERE "male" IS NOT NULL AND "age" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL), mm AS (SELECT min("male") AS mn_male, max("male") AS mx_male, min("age") AS mn_age, max("age") AS mx_age, min("cigsPerDay") AS mn_cigsPerDay, max("cigsPerDay") AS mx_cigsPerDay, min("totChol") AS mn_totChol, max("totChol") AS mx_totChol, min("sysBP") AS mn_sysBP, max("sysBP") AS mx_sysBP, min("glucose") AS mn_glucose, max("glucose") AS mx_glucose FROM kept),
sc AS (SELECT "TenYearCHD" AS y, CASE WHEN mx_male = mn_male THEN 0.5 ELSE (CAST("male" AS DOUBLE) - mn_male) / (mx_male - mn_male) END AS "male", CASE WHEN mx_age = mn_age THEN 0.5 ELSE (CAST("age" AS DOUBLE) - mn_age) / (mx_age - mn_age) END AS "age", CASE WHEN mx_cigsPerDay = mn_cigsPerDay THEN 0.5 ELSE (CAST("cigsPerDay" AS DOUBLE) - mn_cigsPerDay) / (mx_cigsPerDay - mn_cigsPerDay) END AS "cigsPerDay", CASE WHEN mx_totChol = mn_totChol THEN 0.5 ELSE (CAST("totChol" AS DOUBLE) - mn_totChol) / (mx_totChol - mn_totChol) END AS "totChol", CASE WHEN mx_sysBP = mn_sysBP THEN 0.5 ELSE (CAST("sysBP" AS DOUBLE) - mn_sysBP) / (mx_sysBP - mn_sysBP) END AS "sysBP", CASE WHEN mx_glucose = mn_glucose THEN 0.5 ELSE (CAST("glucose" AS DOUBLE) - mn_glucose) / (mx_glucose - mn_glucose) END AS "glucose" FROM kept, mm WHERE ((('0x' || substr(md5('split:' || CAST(participant_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)),
per AS (SELECT y, count(*) AS n, sum("male") AS s_male, sum("age") AS s_age, sum("cigsPerDay") AS s_cigsPerDay, sum("totChol") AS s_totChol, sum("sysBP") AS s_sysBP, sum("glucose") AS s_glucose FROM sc GROUP BY y)
SELECT y AS label, 'prior' AS term, (n + 1.0) / (sum(n) OVER () + 2) AS probability FROM per
UNION ALL
SELECT y, 'male', (s_male + 1.0) / (s_male + s_age + s_cigsPerDay + s_totChol + s_sysBP + s_glucose + 6) FROM per
UNION ALL
SELECT y, 'age', (s_age + 1.0) / (s_male + s_age + s_cigsPerDay + s_totChol + s_sysBP + s_glucose + 6) FROM per
UNION ALL
SELECT y, 'cigsPerDay', (s_cigsPerDay + 1.0) / (s_male + s_age + s_cigsPerDay + s_totChol + s_sysBP + s_glucose + 6) FROM per
UNION ALL
SELECT y, 'totChol', (s_totChol + 1.0) / (s_male + s_age + s_cigsPerDay + s_totChol + s_sysBP + s_glucose + 6) FROM per
UNION ALL
SELECT y, 'sysBP', (s_sysBP + 1.0) / (s_male + s_age + s_cigsPerDay + s_totChol + s_sysBP + s_glucose + 6) FROM per
UNION ALL
SELECT y, 'glucose', (s_glucose + 1.0) / (s_male + s_age + s_cigsPerDay + s_totChol + s_sysBP + s_glucose + 6) FROM per
