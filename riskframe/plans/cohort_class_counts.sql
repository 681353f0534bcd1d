SELECT "TenYearCHD" AS label, CAST(count(*) AS BIGINT) AS n FROM cohort_exams GROUP BY 1
