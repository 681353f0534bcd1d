SELECT label, rows_before, k, rows_before * k AS rows_after FROM (
  SELECT 'No' AS label, n_no AS rows_before, CAST(CASE WHEN minority = 'No' THEN ratio ELSE 1 END AS BIGINT) AS k FROM (SELECT n_no, n_yes, CASE WHEN n_no = 0 OR n_yes = 0 THEN NULL WHEN n_no < n_yes THEN 'No' ELSE 'Yes' END AS minority, CASE WHEN n_no = 0 OR n_yes = 0 THEN NULL ELSE CAST(greatest(1, floor(greatest(n_no, n_yes) / least(n_no, n_yes))) AS BIGINT) END AS ratio FROM (SELECT CAST(count_if("HeartDisease" = 'No') AS BIGINT) AS n_no, CAST(count_if("HeartDisease" = 'Yes') AS BIGINT) AS n_yes FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) tr) c) b
  UNION ALL
  SELECT 'Yes', n_yes, CAST(CASE WHEN minority = 'Yes' THEN ratio ELSE 1 END AS BIGINT) FROM (SELECT n_no, n_yes, CASE WHEN n_no = 0 OR n_yes = 0 THEN NULL WHEN n_no < n_yes THEN 'No' ELSE 'Yes' END AS minority, CASE WHEN n_no = 0 OR n_yes = 0 THEN NULL ELSE CAST(greatest(1, floor(greatest(n_no, n_yes) / least(n_no, n_yes))) AS BIGINT) END AS ratio FROM (SELECT CAST(count_if("HeartDisease" = 'No') AS BIGINT) AS n_no, CAST(count_if("HeartDisease" = 'Yes') AS BIGINT) AS n_yes FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) tr) c) b
) x WHERE rows_before > 0
