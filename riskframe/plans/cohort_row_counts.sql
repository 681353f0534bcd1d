WITH t AS (SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams),
c AS (
  SELECT CAST(count(*) AS BIGINT) AS raw,
         CAST(count_if("male" IS NOT NULL AND "age" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL) AS BIGINT) AS usable,
         CAST(count_if("male" IS NOT NULL AND "age" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL AND ((('0x' || substr(md5('split:' || CAST(participant_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) AS BIGINT) AS train,
         CAST(count_if("male" IS NOT NULL AND "age" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL AND NOT ((('0x' || substr(md5('split:' || CAST(participant_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) AS BIGINT) AS test
  FROM t)
SELECT 'raw' AS stage, raw AS rows FROM c UNION ALL SELECT 'usable', usable FROM c
UNION ALL SELECT 'train', train FROM c UNION ALL SELECT 'test', test FROM c
