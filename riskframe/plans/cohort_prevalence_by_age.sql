SELECT age, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if("TenYearCHD" = 1) AS BIGINT) AS n_positive,
  CAST(count_if("TenYearCHD" = 1) AS DOUBLE) / count(*) AS positive_share
FROM cohort_exams WHERE age IS NOT NULL AND "TenYearCHD" IS NOT NULL GROUP BY age
