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
SELECT 'SkinCancer' AS column_name, "SkinCancer" AS category FROM rb) x WHERE category IS NOT NULL GROUP BY column_name, category),
ts AS (SELECT *, row_number() OVER () AS rn FROM (SELECT * FROM survey_responses WHERE "HeartDisease" IS NOT NULL AND "BMI" IS NOT NULL AND "Smoking" IS NOT NULL AND "AlcoholDrinking" IS NOT NULL AND "Stroke" IS NOT NULL AND "PhysicalHealth" IS NOT NULL AND "MentalHealth" IS NOT NULL AND "DiffWalking" IS NOT NULL AND "Sex" IS NOT NULL AND "AgeCategory" IS NOT NULL AND "Race" IS NOT NULL AND "Diabetic" IS NOT NULL AND "PhysicalActivity" IS NOT NULL AND "GenHealth" IS NOT NULL AND "SleepTime" IS NOT NULL AND "Asthma" IS NOT NULL AND "KidneyDisease" IS NOT NULL AND "SkinCancer" IS NOT NULL AND NOT isnan("BMI") AND NOT isnan("PhysicalHealth") AND NOT isnan("MentalHealth") AND NOT isnan("SleepTime") AND NOT ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75)) t WHERE "Smoking" IN (SELECT category FROM freq WHERE column_name = 'Smoking') AND "AlcoholDrinking" IN (SELECT category FROM freq WHERE column_name = 'AlcoholDrinking') AND "Stroke" IN (SELECT category FROM freq WHERE column_name = 'Stroke') AND "DiffWalking" IN (SELECT category FROM freq WHERE column_name = 'DiffWalking') AND "Sex" IN (SELECT category FROM freq WHERE column_name = 'Sex') AND "AgeCategory" IN (SELECT category FROM freq WHERE column_name = 'AgeCategory') AND "Race" IN (SELECT category FROM freq WHERE column_name = 'Race') AND "Diabetic" IN (SELECT category FROM freq WHERE column_name = 'Diabetic') AND "PhysicalActivity" IN (SELECT category FROM freq WHERE column_name = 'PhysicalActivity') AND "GenHealth" IN (SELECT category FROM freq WHERE column_name = 'GenHealth') AND "Asthma" IN (SELECT category FROM freq WHERE column_name = 'Asthma') AND "KidneyDisease" IN (SELECT category FROM freq WHERE column_name = 'KidneyDisease') AND "SkinCancer" IN (SELECT category FROM freq WHERE column_name = 'SkinCancer'))
SELECT c.response_id, c.column_name, CASE WHEN f.idx < f.m - 1 THEN f.idx END AS slot
FROM (SELECT response_id, rn, 'Smoking' AS column_name, "Smoking" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'AlcoholDrinking' AS column_name, "AlcoholDrinking" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'Stroke' AS column_name, "Stroke" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'DiffWalking' AS column_name, "DiffWalking" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'Sex' AS column_name, "Sex" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'AgeCategory' AS column_name, "AgeCategory" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'Race' AS column_name, "Race" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'Diabetic' AS column_name, "Diabetic" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'PhysicalActivity' AS column_name, "PhysicalActivity" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'GenHealth' AS column_name, "GenHealth" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'Asthma' AS column_name, "Asthma" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'KidneyDisease' AS column_name, "KidneyDisease" AS category FROM ts
UNION ALL
SELECT response_id, rn, 'SkinCancer' AS column_name, "SkinCancer" AS category FROM ts) c JOIN freq f ON f.column_name = c.column_name AND f.category = c.category
