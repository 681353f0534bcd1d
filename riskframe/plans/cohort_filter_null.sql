SELECT * FROM cohort_exams WHERE glucose IS NULL OR glucose = 'NA'
