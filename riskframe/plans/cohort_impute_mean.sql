SELECT participant_id, coalesce(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN CAST("male" AS DOUBLE) END, avg(CASE WHEN NOT isnan(CAST("male" AS DOUBLE)) THEN CAST("male" AS DOUBLE) END) OVER ()) AS "male", coalesce(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN CAST("age" AS DOUBLE) END, avg(CASE WHEN NOT isnan(CAST("age" AS DOUBLE)) THEN CAST("age" AS DOUBLE) END) OVER ()) AS "age", coalesce(CASE WHEN NOT isnan((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) END, avg(CASE WHEN NOT isnan((CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("cigsPerDay", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) END) OVER ()) AS "cigsPerDay", coalesce(CASE WHEN NOT isnan((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) END, avg(CASE WHEN NOT isnan((CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("totChol", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) END) OVER ()) AS "totChol", coalesce(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN CAST("sysBP" AS DOUBLE) END, avg(CASE WHEN NOT isnan(CAST("sysBP" AS DOUBLE)) THEN CAST("sysBP" AS DOUBLE) END) OVER ()) AS "sysBP", coalesce(CASE WHEN NOT isnan((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) END, avg(CASE WHEN NOT isnan((CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END)) THEN (CASE WHEN isfinite(TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract("glucose", '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END) END) OVER ()) AS "glucose", "TenYearCHD" FROM cohort_exams
