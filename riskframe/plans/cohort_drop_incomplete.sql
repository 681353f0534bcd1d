SELECT * FROM cohort_exams WHERE "participant_id" IS NOT NULL AND "male" IS NOT NULL AND "age" IS NOT NULL AND "education" IS NOT NULL AND "currentSmoker" IS NOT NULL AND "cigsPerDay" IS NOT NULL AND "BPMeds" IS NOT NULL AND "prevalentStroke" IS NOT NULL AND "prevalentHyp" IS NOT NULL AND "diabetes" IS NOT NULL AND "totChol" IS NOT NULL AND "sysBP" IS NOT NULL AND NOT isnan("sysBP") AND "diaBP" IS NOT NULL AND NOT isnan("diaBP") AND "BMI" IS NOT NULL AND "heartRate" IS NOT NULL AND "glucose" IS NOT NULL AND "TenYearCHD" IS NOT NULL
