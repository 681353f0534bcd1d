SELECT 'BMI' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("BMI" AS DOUBLE)) THEN "BMI" END AS DOUBLE)) AS max FROM survey_responses WHERE TRUE
UNION ALL
SELECT 'PhysicalHealth' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("PhysicalHealth" AS DOUBLE)) THEN "PhysicalHealth" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("PhysicalHealth" AS DOUBLE)) THEN "PhysicalHealth" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("PhysicalHealth" AS DOUBLE)) THEN "PhysicalHealth" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("PhysicalHealth" AS DOUBLE)) THEN "PhysicalHealth" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("PhysicalHealth" AS DOUBLE)) THEN "PhysicalHealth" END AS DOUBLE)) AS max FROM survey_responses WHERE TRUE
UNION ALL
SELECT 'MentalHealth' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("MentalHealth" AS DOUBLE)) THEN "MentalHealth" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("MentalHealth" AS DOUBLE)) THEN "MentalHealth" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("MentalHealth" AS DOUBLE)) THEN "MentalHealth" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("MentalHealth" AS DOUBLE)) THEN "MentalHealth" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("MentalHealth" AS DOUBLE)) THEN "MentalHealth" END AS DOUBLE)) AS max FROM survey_responses WHERE TRUE
UNION ALL
SELECT 'SleepTime' AS column_name, CAST(count(CAST(CASE WHEN NOT isnan(CAST("SleepTime" AS DOUBLE)) THEN "SleepTime" END AS DOUBLE)) AS BIGINT) AS n, avg(CAST(CASE WHEN NOT isnan(CAST("SleepTime" AS DOUBLE)) THEN "SleepTime" END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN NOT isnan(CAST("SleepTime" AS DOUBLE)) THEN "SleepTime" END AS DOUBLE)) AS stddev, min(CAST(CASE WHEN NOT isnan(CAST("SleepTime" AS DOUBLE)) THEN "SleepTime" END AS DOUBLE)) AS min, max(CAST(CASE WHEN NOT isnan(CAST("SleepTime" AS DOUBLE)) THEN "SleepTime" END AS DOUBLE)) AS max FROM survey_responses WHERE TRUE
