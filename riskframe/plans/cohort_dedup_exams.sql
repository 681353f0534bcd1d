SELECT * FROM cohort_exams QUALIFY row_number() OVER (PARTITION BY participant_id) = 1
