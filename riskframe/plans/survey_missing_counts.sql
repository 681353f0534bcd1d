SELECT 'response_id' AS column_name, CAST(count_if("response_id" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'state_code' AS column_name, CAST(count_if("state_code" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("state_code" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'interview_ts' AS column_name, CAST(count_if("interview_ts" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'received_ts' AS column_name, CAST(count_if("received_ts" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'HeartDisease' AS column_name, CAST(count_if("HeartDisease" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("HeartDisease" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'BMI' AS column_name, CAST(count_if("BMI" IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan("BMI")) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'Smoking' AS column_name, CAST(count_if("Smoking" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("Smoking" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'AlcoholDrinking' AS column_name, CAST(count_if("AlcoholDrinking" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("AlcoholDrinking" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'Stroke' AS column_name, CAST(count_if("Stroke" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("Stroke" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'PhysicalHealth' AS column_name, CAST(count_if("PhysicalHealth" IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan("PhysicalHealth")) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'MentalHealth' AS column_name, CAST(count_if("MentalHealth" IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan("MentalHealth")) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'DiffWalking' AS column_name, CAST(count_if("DiffWalking" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("DiffWalking" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'Sex' AS column_name, CAST(count_if("Sex" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("Sex" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'AgeCategory' AS column_name, CAST(count_if("AgeCategory" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("AgeCategory" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'Race' AS column_name, CAST(count_if("Race" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("Race" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'Diabetic' AS column_name, CAST(count_if("Diabetic" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("Diabetic" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'PhysicalActivity' AS column_name, CAST(count_if("PhysicalActivity" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("PhysicalActivity" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'GenHealth' AS column_name, CAST(count_if("GenHealth" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("GenHealth" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'SleepTime' AS column_name, CAST(count_if("SleepTime" IS NULL) AS BIGINT) AS n_null, CAST(count_if(isnan("SleepTime")) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'Asthma' AS column_name, CAST(count_if("Asthma" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("Asthma" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'KidneyDisease' AS column_name, CAST(count_if("KidneyDisease" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("KidneyDisease" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
UNION ALL
SELECT 'SkinCancer' AS column_name, CAST(count_if("SkinCancer" IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count_if("SkinCancer" = 'NA') AS BIGINT) AS n_sentinel FROM survey_responses
