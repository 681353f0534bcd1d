WITH once AS (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
cnt AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n,
                   lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS k
            FROM (SELECT 'Smoking' AS column_name, "Smoking" AS value FROM once WHERE "Smoking" IS NOT NULL
UNION ALL
SELECT 'AlcoholDrinking' AS column_name, "AlcoholDrinking" AS value FROM once WHERE "AlcoholDrinking" IS NOT NULL
UNION ALL
SELECT 'Stroke' AS column_name, "Stroke" AS value FROM once WHERE "Stroke" IS NOT NULL
UNION ALL
SELECT 'DiffWalking' AS column_name, "DiffWalking" AS value FROM once WHERE "DiffWalking" IS NOT NULL
UNION ALL
SELECT 'Sex' AS column_name, "Sex" AS value FROM once WHERE "Sex" IS NOT NULL
UNION ALL
SELECT 'AgeCategory' AS column_name, "AgeCategory" AS value FROM once WHERE "AgeCategory" IS NOT NULL
UNION ALL
SELECT 'Race' AS column_name, "Race" AS value FROM once WHERE "Race" IS NOT NULL
UNION ALL
SELECT 'Diabetic' AS column_name, "Diabetic" AS value FROM once WHERE "Diabetic" IS NOT NULL
UNION ALL
SELECT 'PhysicalActivity' AS column_name, "PhysicalActivity" AS value FROM once WHERE "PhysicalActivity" IS NOT NULL
UNION ALL
SELECT 'GenHealth' AS column_name, "GenHealth" AS value FROM once WHERE "GenHealth" IS NOT NULL
UNION ALL
SELECT 'Asthma' AS column_name, "Asthma" AS value FROM once WHERE "Asthma" IS NOT NULL
UNION ALL
SELECT 'KidneyDisease' AS column_name, "KidneyDisease" AS value FROM once WHERE "KidneyDisease" IS NOT NULL
UNION ALL
SELECT 'SkinCancer' AS column_name, "SkinCancer" AS value FROM once WHERE "SkinCancer" IS NOT NULL
UNION ALL
SELECT 'HeartDisease' AS column_name, "HeartDisease" AS value FROM once WHERE "HeartDisease" IS NOT NULL) x GROUP BY column_name, value),
canon AS (SELECT column_name, k,
                 first(value ORDER BY n DESC, value COLLATE "C" ASC) AS canonical,
                 max(n) AS n_canonical FROM cnt GROUP BY column_name, k)
SELECT t."response_id",
  t."state_code",
  t."interview_ts",
  t."received_ts",
  (SELECT canonical FROM canon WHERE column_name = 'HeartDisease' AND k = lower(regexp_replace(t."HeartDisease", '^\s+|\s+$', '', 'g'))) AS "HeartDisease",
  t."BMI",
  (SELECT canonical FROM canon WHERE column_name = 'Smoking' AND k = lower(regexp_replace(t."Smoking", '^\s+|\s+$', '', 'g'))) AS "Smoking",
  (SELECT canonical FROM canon WHERE column_name = 'AlcoholDrinking' AND k = lower(regexp_replace(t."AlcoholDrinking", '^\s+|\s+$', '', 'g'))) AS "AlcoholDrinking",
  (SELECT canonical FROM canon WHERE column_name = 'Stroke' AND k = lower(regexp_replace(t."Stroke", '^\s+|\s+$', '', 'g'))) AS "Stroke",
  t."PhysicalHealth",
  t."MentalHealth",
  (SELECT canonical FROM canon WHERE column_name = 'DiffWalking' AND k = lower(regexp_replace(t."DiffWalking", '^\s+|\s+$', '', 'g'))) AS "DiffWalking",
  (SELECT canonical FROM canon WHERE column_name = 'Sex' AND k = lower(regexp_replace(t."Sex", '^\s+|\s+$', '', 'g'))) AS "Sex",
  (SELECT canonical FROM canon WHERE column_name = 'AgeCategory' AND k = lower(regexp_replace(t."AgeCategory", '^\s+|\s+$', '', 'g'))) AS "AgeCategory",
  (SELECT canonical FROM canon WHERE column_name = 'Race' AND k = lower(regexp_replace(t."Race", '^\s+|\s+$', '', 'g'))) AS "Race",
  (SELECT canonical FROM canon WHERE column_name = 'Diabetic' AND k = lower(regexp_replace(t."Diabetic", '^\s+|\s+$', '', 'g'))) AS "Diabetic",
  (SELECT canonical FROM canon WHERE column_name = 'PhysicalActivity' AND k = lower(regexp_replace(t."PhysicalActivity", '^\s+|\s+$', '', 'g'))) AS "PhysicalActivity",
  (SELECT canonical FROM canon WHERE column_name = 'GenHealth' AND k = lower(regexp_replace(t."GenHealth", '^\s+|\s+$', '', 'g'))) AS "GenHealth",
  t."SleepTime",
  (SELECT canonical FROM canon WHERE column_name = 'Asthma' AND k = lower(regexp_replace(t."Asthma", '^\s+|\s+$', '', 'g'))) AS "Asthma",
  (SELECT canonical FROM canon WHERE column_name = 'KidneyDisease' AND k = lower(regexp_replace(t."KidneyDisease", '^\s+|\s+$', '', 'g'))) AS "KidneyDisease",
  (SELECT canonical FROM canon WHERE column_name = 'SkinCancer' AND k = lower(regexp_replace(t."SkinCancer", '^\s+|\s+$', '', 'g'))) AS "SkinCancer"
FROM once t
WHERE t."HeartDisease" IS NOT NULL
  AND t."BMI" IS NOT NULL AND NOT isnan(t."BMI")
  AND t."Smoking" IS NOT NULL
  AND t."AlcoholDrinking" IS NOT NULL
  AND t."Stroke" IS NOT NULL
  AND t."PhysicalHealth" IS NOT NULL AND NOT isnan(t."PhysicalHealth")
  AND t."MentalHealth" IS NOT NULL AND NOT isnan(t."MentalHealth")
  AND t."DiffWalking" IS NOT NULL
  AND t."Sex" IS NOT NULL
  AND t."AgeCategory" IS NOT NULL
  AND t."Race" IS NOT NULL
  AND t."Diabetic" IS NOT NULL
  AND t."PhysicalActivity" IS NOT NULL
  AND t."GenHealth" IS NOT NULL
  AND t."SleepTime" IS NOT NULL AND NOT isnan(t."SleepTime")
  AND t."Asthma" IS NOT NULL
  AND t."KidneyDisease" IS NOT NULL
  AND t."SkinCancer" IS NOT NULL
