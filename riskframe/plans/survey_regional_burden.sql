WITH answers AS (
  SELECT state_code, "HeartDisease" = 'Yes' AS ill
  FROM (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1)
  WHERE "HeartDisease" IN ('Yes', 'No')),
areas AS (
  SELECT region, CAST(adult_population AS DOUBLE) AS adults, count(*) AS n, avg(CAST(ill AS DOUBLE)) AS p
  FROM answers JOIN survey_states USING (state_code) GROUP BY state_code, region, adult_population),
sums AS (
  SELECT region, sum(n) AS n, sum(adults) AS adults, sum(adults * p) AS affected,
         CASE WHEN min(n) > 1 THEN sum(adults * adults * p * (1 - p) / nullif(n - 1, 0)) END AS variance
  FROM areas GROUP BY ROLLUP (region))
SELECT region, CAST(n AS BIGINT) AS n_responses, CAST(adults AS BIGINT) AS adults, affected AS affected_adults,
       affected / nullif(adults, 0) AS prevalence,
       affected / nullif(adults, 0) - 1.96 * sqrt(variance) / nullif(adults, 0) AS ci_low,
       affected / nullif(adults, 0) + 1.96 * sqrt(variance) / nullif(adults, 0) AS ci_high
FROM sums
