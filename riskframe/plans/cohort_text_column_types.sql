WITH t AS (SELECT 'education' AS column_name, CAST(count("education") AS BIGINT) AS n_values, CAST(count_if("education" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("education" <> 'NA' AND regexp_full_match("education", '-?[0-9]+') AND TRY_CAST("education" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("education" <> 'NA' AND NOT ("education" <> 'NA' AND regexp_full_match("education", '-?[0-9]+') AND TRY_CAST("education" AS INTEGER) IS NOT NULL) AND regexp_full_match("education", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("education" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams
UNION ALL SELECT 'cigsPerDay' AS column_name, CAST(count("cigsPerDay") AS BIGINT) AS n_values, CAST(count_if("cigsPerDay" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("cigsPerDay" <> 'NA' AND regexp_full_match("cigsPerDay", '-?[0-9]+') AND TRY_CAST("cigsPerDay" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("cigsPerDay" <> 'NA' AND NOT ("cigsPerDay" <> 'NA' AND regexp_full_match("cigsPerDay", '-?[0-9]+') AND TRY_CAST("cigsPerDay" AS INTEGER) IS NOT NULL) AND regexp_full_match("cigsPerDay", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("cigsPerDay" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams
UNION ALL SELECT 'BPMeds' AS column_name, CAST(count("BPMeds") AS BIGINT) AS n_values, CAST(count_if("BPMeds" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("BPMeds" <> 'NA' AND regexp_full_match("BPMeds", '-?[0-9]+') AND TRY_CAST("BPMeds" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("BPMeds" <> 'NA' AND NOT ("BPMeds" <> 'NA' AND regexp_full_match("BPMeds", '-?[0-9]+') AND TRY_CAST("BPMeds" AS INTEGER) IS NOT NULL) AND regexp_full_match("BPMeds", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("BPMeds" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams
UNION ALL SELECT 'totChol' AS column_name, CAST(count("totChol") AS BIGINT) AS n_values, CAST(count_if("totChol" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("totChol" <> 'NA' AND regexp_full_match("totChol", '-?[0-9]+') AND TRY_CAST("totChol" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("totChol" <> 'NA' AND NOT ("totChol" <> 'NA' AND regexp_full_match("totChol", '-?[0-9]+') AND TRY_CAST("totChol" AS INTEGER) IS NOT NULL) AND regexp_full_match("totChol", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("totChol" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams
UNION ALL SELECT 'BMI' AS column_name, CAST(count("BMI") AS BIGINT) AS n_values, CAST(count_if("BMI" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("BMI" <> 'NA' AND regexp_full_match("BMI", '-?[0-9]+') AND TRY_CAST("BMI" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("BMI" <> 'NA' AND NOT ("BMI" <> 'NA' AND regexp_full_match("BMI", '-?[0-9]+') AND TRY_CAST("BMI" AS INTEGER) IS NOT NULL) AND regexp_full_match("BMI", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("BMI" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams
UNION ALL SELECT 'heartRate' AS column_name, CAST(count("heartRate") AS BIGINT) AS n_values, CAST(count_if("heartRate" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("heartRate" <> 'NA' AND regexp_full_match("heartRate", '-?[0-9]+') AND TRY_CAST("heartRate" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("heartRate" <> 'NA' AND NOT ("heartRate" <> 'NA' AND regexp_full_match("heartRate", '-?[0-9]+') AND TRY_CAST("heartRate" AS INTEGER) IS NOT NULL) AND regexp_full_match("heartRate", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("heartRate" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams
UNION ALL SELECT 'glucose' AS column_name, CAST(count("glucose") AS BIGINT) AS n_values, CAST(count_if("glucose" = 'NA') AS BIGINT) AS n_na,
  CAST(count_if(("glucose" <> 'NA' AND regexp_full_match("glucose", '-?[0-9]+') AND TRY_CAST("glucose" AS INTEGER) IS NOT NULL)) AS BIGINT) AS n_integer, CAST(count_if(("glucose" <> 'NA' AND NOT ("glucose" <> 'NA' AND regexp_full_match("glucose", '-?[0-9]+') AND TRY_CAST("glucose" AS INTEGER) IS NOT NULL) AND regexp_full_match("glucose", '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST("glucose" AS DOUBLE)), false))) AS BIGINT) AS n_decimal FROM cohort_exams),
o AS (SELECT *, n_values - n_na - n_integer - n_decimal AS n_other FROM t)
SELECT column_name, n_values, n_na, n_integer, n_decimal, n_other, CASE WHEN n_values = 0 THEN 'string' WHEN n_na = 0 AND n_decimal = 0 AND n_other = 0 THEN 'int' WHEN n_na = 0 AND n_other = 0 THEN 'double' ELSE 'string' END AS inferred, CASE WHEN n_values = 0 THEN 'string' WHEN 0 = 0 AND n_decimal = 0 AND n_other = 0 THEN 'int' WHEN 0 = 0 AND n_other = 0 THEN 'double' ELSE 'string' END AS inferred_na_null FROM o
