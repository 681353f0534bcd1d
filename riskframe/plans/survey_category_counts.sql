SELECT column_name, category, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count_if(label = 'Yes') AS BIGINT) AS n_yes, CAST(count_if(label = 'No') AS BIGINT) AS n_no,
  CAST(count_if(label = 'Yes') AS DOUBLE) / nullif(count_if(label = 'Yes') + count_if(label = 'No'), 0) AS yes_share
FROM (SELECT 'Smoking' AS column_name, "Smoking" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'AlcoholDrinking' AS column_name, "AlcoholDrinking" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'Stroke' AS column_name, "Stroke" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'DiffWalking' AS column_name, "DiffWalking" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'Sex' AS column_name, "Sex" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'AgeCategory' AS column_name, "AgeCategory" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'Race' AS column_name, "Race" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'Diabetic' AS column_name, "Diabetic" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'PhysicalActivity' AS column_name, "PhysicalActivity" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'GenHealth' AS column_name, "GenHealth" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'Asthma' AS column_name, "Asthma" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'KidneyDisease' AS column_name, "KidneyDisease" AS category, "HeartDisease" AS label FROM survey_responses
UNION ALL
SELECT 'SkinCancer' AS column_name, "SkinCancer" AS category, "HeartDisease" AS label FROM survey_responses) x GROUP BY column_name, category
