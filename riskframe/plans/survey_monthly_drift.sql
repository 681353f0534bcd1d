WITH once AS (
  SELECT *, CAST(date_trunc('month', interview_ts AT TIME ZONE 'UTC') AS DATE) AS month FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
texts AS (
  SELECT month, 'HeartDisease' AS column_name, CAST("HeartDisease" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'Smoking' AS column_name, CAST("Smoking" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'AlcoholDrinking' AS column_name, CAST("AlcoholDrinking" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'Stroke' AS column_name, CAST("Stroke" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'DiffWalking' AS column_name, CAST("DiffWalking" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'Sex' AS column_name, CAST("Sex" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'AgeCategory' AS column_name, CAST("AgeCategory" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'Race' AS column_name, CAST("Race" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'Diabetic' AS column_name, CAST("Diabetic" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'PhysicalActivity' AS column_name, CAST("PhysicalActivity" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'GenHealth' AS column_name, CAST("GenHealth" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'Asthma' AS column_name, CAST("Asthma" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'KidneyDisease' AS column_name, CAST("KidneyDisease" AS VARCHAR) AS value FROM once
  UNION ALL SELECT month, 'SkinCancer' AS column_name, CAST("SkinCancer" AS VARCHAR) AS value FROM once),
numbers AS (
  SELECT month, column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM (
  SELECT month, 'BMI' AS column_name, CAST("BMI" AS DOUBLE) AS value FROM once
  UNION ALL SELECT month, 'PhysicalHealth' AS column_name, CAST("PhysicalHealth" AS DOUBLE) AS value FROM once
  UNION ALL SELECT month, 'MentalHealth' AS column_name, CAST("MentalHealth" AS DOUBLE) AS value FROM once
  UNION ALL SELECT month, 'SleepTime' AS column_name, CAST("SleepTime" AS DOUBLE) AS value FROM once) all_numbers),
sizes AS (
  SELECT month, column_name, count(value) AS n, count(*) AS total,
         first_value(count(value)) OVER (PARTITION BY column_name ORDER BY month) AS n_first, min(month) OVER () AS first_month
  FROM (SELECT month, column_name, value FROM texts UNION ALL SELECT month, column_name, CAST(value AS VARCHAR) FROM numbers) cells
  GROUP BY month, column_name),
-- Every value of a column beside every month, so that values which only one of the two months has count too.
text_pairs AS (
  SELECT s.month, s.column_name, v.value, s.n, s.n_first,
         (SELECT count(*) FROM texts t WHERE t.month = s.month AND t.column_name = s.column_name AND t.value = v.value) AS here,
         (SELECT count(*) FROM texts t WHERE t.month = s.first_month AND t.column_name = s.column_name AND t.value = v.value) AS there
  FROM sizes s JOIN (SELECT DISTINCT column_name, value FROM texts WHERE value IS NOT NULL) v ON v.column_name = s.column_name),
number_counts AS (SELECT month, column_name, value, count(*) AS n FROM numbers WHERE value IS NOT NULL GROUP BY ALL),
number_grid AS (
  SELECT s.month, s.column_name, v.value, s.n, s.n_first, s.first_month
  FROM sizes s JOIN (SELECT DISTINCT column_name, value FROM number_counts) v ON v.column_name = s.column_name),
number_pairs AS (
  SELECT g.month, g.column_name, g.n, g.n_first,
         sum(coalesce(h.n, 0)) OVER up_to AS here, sum(coalesce(t.n, 0)) OVER up_to AS there
  FROM number_grid g
  LEFT JOIN number_counts h ON h.month = g.month AND h.column_name = g.column_name AND h.value = g.value
  LEFT JOIN number_counts t ON t.month = g.first_month AND t.column_name = g.column_name AND t.value = g.value
  WINDOW up_to AS (PARTITION BY g.month, g.column_name ORDER BY g.value)),
apart AS (
  SELECT month, column_name, sum(abs(here * n_first - there * n)) / 2.0 AS apart FROM text_pairs GROUP BY ALL
  UNION ALL SELECT month, column_name, max(abs(here * n_first - there * n)) FROM number_pairs GROUP BY ALL)
SELECT s.month, s.column_name, s.n, (s.total - s.n) / s.total AS missing_share,
       CASE WHEN s.n > 0 AND s.n_first > 0 THEN CAST(a.apart AS DOUBLE) / (CAST(s.n AS DOUBLE) * s.n_first) END AS distance
FROM sizes s LEFT JOIN apart a ON a.month = s.month AND a.column_name = s.column_name
