SELECT "participant_id", "male", "age", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("education", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "education", "currentSmoker", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "cigsPerDay", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BPMeds", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "totChol", "sysBP", "diaBP", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("BMI", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "BMI", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("heartRate", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "heartRate", TRY_CAST(trunc((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) AS INTEGER) AS "glucose", "TenYearCHD" FROM cohort_exams
