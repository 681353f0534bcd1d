SELECT "participant_id", "male", "age", CASE WHEN "education" = 'NA' THEN NULL ELSE "education" END AS "education", "currentSmoker", CASE WHEN "cigsPerDay" = 'NA' THEN NULL ELSE "cigsPerDay" END AS "cigsPerDay", CASE WHEN "BPMeds" = 'NA' THEN NULL ELSE "BPMeds" END AS "BPMeds", "prevalentStroke", "prevalentHyp", "diabetes", CASE WHEN "totChol" = 'NA' THEN NULL ELSE "totChol" END AS "totChol", "sysBP", "diaBP", CASE WHEN "BMI" = 'NA' THEN NULL ELSE "BMI" END AS "BMI", CASE WHEN "heartRate" = 'NA' THEN NULL ELSE "heartRate" END AS "heartRate", CASE WHEN "glucose" = 'NA' THEN NULL ELSE "glucose" END AS "glucose", "TenYearCHD" FROM cohort_exams
