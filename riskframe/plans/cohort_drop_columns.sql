SELECT "participant_id", "male", "age", "cigsPerDay", "totChol", "sysBP", "glucose", "TenYearCHD" FROM cohort_exams
