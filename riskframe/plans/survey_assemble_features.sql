WITH rb AS (SELECT tr.* FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) tr, (SELECT n_no, n_yes, CASE WHEN n_no = 0 OR n_yes = 0 THEN NULL WHEN n_no < n_yes THEN 'No' ELSE 'Yes' END AS minority, CASE WHEN n_no = 0 OR n_yes = 0 THEN NULL ELSE CAST(greatest(1, floor(greatest(n_no, n_yes) / least(n_no, n_yes))) AS BIGINT) END AS ratio FROM (SELECT CAST(count_if("HeartDisease" = 'No') AS BIGINT) AS n_no, CAST(count_if("HeartDisease" = 'Yes') AS BIGINT) AS n_yes FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) tr) c) b,
  range(CAST(CASE WHEN b.minority IS NOT NULL AND tr."HeartDisease" = b.minority THEN b.ratio ELSE 1 END AS BIGINT)) r),
freq AS (
  SELECT column_name, category, CAST(count(*) AS BIGINT) AS n,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category COLLATE "C" ASC) - 1 AS INTEGER) AS idx,
         count(*) OVER (PARTITION BY column_name) AS m
  FROM (SELECT 'Smoking' AS column_name, "Smoking" AS category FROM rb
UNION ALL
SELECT 'AlcoholDrinking' AS column_name, "AlcoholDrinking" AS category FROM rb
UNION ALL
SELECT 'Stroke' AS column_name, "Stroke" AS category FROM rb
UNION ALL
SELECT 'DiffWalking' AS column_name, "DiffWalking" AS category FROM rb
UNION ALL
SELECT 'Sex' AS column_name, "Sex" AS category FROM rb
UNION ALL
SELECT 'AgeCategory' AS column_name, "AgeCategory" AS category FROM rb
UNION ALL
SELECT 'Race' AS column_name, "Race" AS category FROM rb
UNION ALL
SELECT 'Diabetic' AS column_name, "Diabetic" AS category FROM rb
UNION ALL
SELECT 'PhysicalActivity' AS column_name, "PhysicalActivity" AS category FROM rb
UNION ALL
SELECT 'GenHealth' AS column_name, "GenHealth" AS category FROM rb
UNION ALL
SELECT 'Asthma' AS column_name, "Asthma" AS category FROM rb
UNION ALL
SELECT 'KidneyDisease' AS column_name, "KidneyDisease" AS category FROM rb
UNION ALL
SELECT 'SkinCancer' AS column_name, "SkinCancer" AS category FROM rb) x WHERE category IS NOT NULL GROUP BY column_name, category)
SELECT t.response_id, CAST(flatten([list_transform(range(f0.m - 1), lambda j: CASE WHEN j = f0.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f1.m - 1), lambda j: CASE WHEN j = f1.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f2.m - 1), lambda j: CASE WHEN j = f2.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f3.m - 1), lambda j: CASE WHEN j = f3.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f4.m - 1), lambda j: CASE WHEN j = f4.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f5.m - 1), lambda j: CASE WHEN j = f5.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f6.m - 1), lambda j: CASE WHEN j = f6.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f7.m - 1), lambda j: CASE WHEN j = f7.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f8.m - 1), lambda j: CASE WHEN j = f8.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f9.m - 1), lambda j: CASE WHEN j = f9.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f10.m - 1), lambda j: CASE WHEN j = f10.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f11.m - 1), lambda j: CASE WHEN j = f11.idx THEN 1.0 ELSE 0.0 END), list_transform(range(f12.m - 1), lambda j: CASE WHEN j = f12.idx THEN 1.0 ELSE 0.0 END), [CAST(t."BMI" AS DOUBLE), CAST(t."PhysicalHealth" AS DOUBLE), CAST(t."MentalHealth" AS DOUBLE), CAST(t."SleepTime" AS DOUBLE)]]) AS DOUBLE[]) AS features
FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND NOT ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) t
JOIN freq f0 ON f0.column_name = 'Smoking' AND f0.category = t."Smoking"
JOIN freq f1 ON f1.column_name = 'AlcoholDrinking' AND f1.category = t."AlcoholDrinking"
JOIN freq f2 ON f2.column_name = 'Stroke' AND f2.category = t."Stroke"
JOIN freq f3 ON f3.column_name = 'DiffWalking' AND f3.category = t."DiffWalking"
JOIN freq f4 ON f4.column_name = 'Sex' AND f4.category = t."Sex"
JOIN freq f5 ON f5.column_name = 'AgeCategory' AND f5.category = t."AgeCategory"
JOIN freq f6 ON f6.column_name = 'Race' AND f6.category = t."Race"
JOIN freq f7 ON f7.column_name = 'Diabetic' AND f7.category = t."Diabetic"
JOIN freq f8 ON f8.column_name = 'PhysicalActivity' AND f8.category = t."PhysicalActivity"
JOIN freq f9 ON f9.column_name = 'GenHealth' AND f9.category = t."GenHealth"
JOIN freq f10 ON f10.column_name = 'Asthma' AND f10.category = t."Asthma"
JOIN freq f11 ON f11.column_name = 'KidneyDisease' AND f11.category = t."KidneyDisease"
JOIN freq f12 ON f12.column_name = 'SkinCancer' AND f12.category = t."SkinCancer"
