SELECT CAST(count(*) AS BIGINT) AS n_test, CAST(count_if("HeartDisease" = 'No') AS BIGINT) AS n_no,
  CAST(count_if("HeartDisease" = 'No') AS DOUBLE) / nullif(count(*), 0) AS baseline_accuracy
FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND NOT ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) t
