WITH cnt AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n,
                   lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS k
            FROM (SELECT 'Smoking' AS column_name, "Smoking" AS value FROM survey_responses WHERE "Smoking" IS NOT NULL
UNION ALL
SELECT 'AlcoholDrinking' AS column_name, "AlcoholDrinking" AS value FROM survey_responses WHERE "AlcoholDrinking" IS NOT NULL
UNION ALL
SELECT 'Stroke' AS column_name, "Stroke" AS value FROM survey_responses WHERE "Stroke" IS NOT NULL
UNION ALL
SELECT 'DiffWalking' AS column_name, "DiffWalking" AS value FROM survey_responses WHERE "DiffWalking" IS NOT NULL
UNION ALL
SELECT 'Sex' AS column_name, "Sex" AS value FROM survey_responses WHERE "Sex" IS NOT NULL
UNION ALL
SELECT 'AgeCategory' AS column_name, "AgeCategory" AS value FROM survey_responses WHERE "AgeCategory" IS NOT NULL
UNION ALL
SELECT 'Race' AS column_name, "Race" AS value FROM survey_responses WHERE "Race" IS NOT NULL
UNION ALL
SELECT 'Diabetic' AS column_name, "Diabetic" AS value FROM survey_responses WHERE "Diabetic" IS NOT NULL
UNION ALL
SELECT 'PhysicalActivity' AS column_name, "PhysicalActivity" AS value FROM survey_responses WHERE "PhysicalActivity" IS NOT NULL
UNION ALL
SELECT 'GenHealth' AS column_name, "GenHealth" AS value FROM survey_responses WHERE "GenHealth" IS NOT NULL
UNION ALL
SELECT 'Asthma' AS column_name, "Asthma" AS value FROM survey_responses WHERE "Asthma" IS NOT NULL
UNION ALL
SELECT 'KidneyDisease' AS column_name, "KidneyDisease" AS value FROM survey_responses WHERE "KidneyDisease" IS NOT NULL
UNION ALL
SELECT 'SkinCancer' AS column_name, "SkinCancer" AS value FROM survey_responses WHERE "SkinCancer" IS NOT NULL
UNION ALL
SELECT 'HeartDisease' AS column_name, "HeartDisease" AS value FROM survey_responses WHERE "HeartDisease" IS NOT NULL) x GROUP BY column_name, value),
canon AS (SELECT column_name, k,
                 first(value ORDER BY n DESC, value COLLATE "C" ASC) AS canonical,
                 max(n) AS n_canonical FROM cnt GROUP BY column_name, k)
SELECT c.column_name, c.value, k2.canonical, c.n, k2.n_canonical FROM cnt c JOIN canon k2 USING (column_name, k)
WHERE c.value <> k2.canonical
