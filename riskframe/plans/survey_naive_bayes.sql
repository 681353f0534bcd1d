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
slots AS (SELECT column_name, category FROM freq WHERE idx < m - 1),
classes AS (SELECT DISTINCT "HeartDisease" AS y FROM rb),
cell_counts AS (SELECT y, column_name, category, count(*) AS n FROM (SELECT "HeartDisease" AS y, 'Smoking' AS column_name, "Smoking" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'AlcoholDrinking' AS column_name, "AlcoholDrinking" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'Stroke' AS column_name, "Stroke" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'DiffWalking' AS column_name, "DiffWalking" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'Sex' AS column_name, "Sex" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'AgeCategory' AS column_name, "AgeCategory" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'Race' AS column_name, "Race" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'Diabetic' AS column_name, "Diabetic" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'PhysicalActivity' AS column_name, "PhysicalActivity" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'GenHealth' AS column_name, "GenHealth" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'Asthma' AS column_name, "Asthma" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'KidneyDisease' AS column_name, "KidneyDisease" AS category FROM rb
UNION ALL
SELECT "HeartDisease" AS y, 'SkinCancer' AS column_name, "SkinCancer" AS category FROM rb) x GROUP BY ALL),
slot_counts AS (SELECT c.y, s.column_name, s.category, coalesce(cc.n, 0) AS n FROM classes c CROSS JOIN slots s
                LEFT JOIN cell_counts cc ON cc.y = c.y AND cc.column_name = s.column_name AND cc.category = s.category),
dsums AS (SELECT "HeartDisease" AS y, sum("BMI") AS s_BMI, sum("PhysicalHealth") AS s_PhysicalHealth, sum("MentalHealth") AS s_MentalHealth, sum("SleepTime") AS s_SleepTime FROM rb GROUP BY 1),
terms AS (SELECT y, column_name || '=' || category AS term, CAST(n AS DOUBLE) AS s FROM slot_counts
UNION ALL
SELECT y, 'BMI', s_BMI FROM dsums
UNION ALL
SELECT y, 'PhysicalHealth', s_PhysicalHealth FROM dsums
UNION ALL
SELECT y, 'MentalHealth', s_MentalHealth FROM dsums
UNION ALL
SELECT y, 'SleepTime', s_SleepTime FROM dsums),
totals AS (SELECT y, sum(s) AS total FROM terms GROUP BY y),
nfeat AS (SELECT count(*) + 4 AS f FROM slots),
priors AS (SELECT "HeartDisease" AS y, count(*) AS n FROM rb GROUP BY 1)
SELECT p.y AS label, 'prior' AS term, (p.n + 1.0) / ((SELECT sum(n) FROM priors) + 2) AS probability FROM priors p
UNION ALL
SELECT t.y, t.term, (t.s + 1.0) / (tt.total + nf.f) FROM terms t JOIN totals tt USING (y), nfeat nf
