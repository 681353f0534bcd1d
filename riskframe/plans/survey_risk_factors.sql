WITH people AS (
  SELECT *, lower(regexp_replace("HeartDisease", '^\s+|\s+$', '', 'g')) AS label, lower(regexp_replace("AgeCategory", '^\s+|\s+$', '', 'g')) AS age, lower(regexp_replace("Sex", '^\s+|\s+$', '', 'g')) AS sex_folded
  FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
answers AS (
  SELECT 'Smoking' AS factor, lower(regexp_replace("Smoking", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'AlcoholDrinking' AS factor, lower(regexp_replace("AlcoholDrinking", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'Stroke' AS factor, lower(regexp_replace("Stroke", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'DiffWalking' AS factor, lower(regexp_replace("DiffWalking", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'PhysicalActivity' AS factor, lower(regexp_replace("PhysicalActivity", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'Asthma' AS factor, lower(regexp_replace("Asthma", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'KidneyDisease' AS factor, lower(regexp_replace("KidneyDisease", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people
  UNION ALL SELECT 'SkinCancer' AS factor, lower(regexp_replace("SkinCancer", '^\s+|\s+$', '', 'g')) AS exposed, label, age, sex_folded FROM people),
strata AS (
  SELECT factor, CAST(count(*) AS DOUBLE) AS n,
         count_if(exposed = 'yes' AND label = 'yes') AS a, count_if(exposed = 'yes' AND label = 'no') AS b,
         count_if(exposed = 'no' AND label = 'yes') AS c, count_if(exposed = 'no' AND label = 'no') AS d
  FROM answers
  WHERE exposed IN ('yes', 'no') AND label IN ('yes', 'no') AND age IS NOT NULL AND sex_folded IS NOT NULL
  GROUP BY factor, age, sex_folded),
sums AS (
  SELECT factor, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d, sum(a * d / n) AS r, sum(b * c / n) AS s,
         sum((a + d) / n * (a * d / n)) AS pr, sum((a + d) / n * (b * c / n) + (b + c) / n * (a * d / n)) AS ps_qr,
         sum((b + c) / n * (b * c / n)) AS qs
  FROM strata GROUP BY factor),
spread AS (
  SELECT *, r / nullif(s, 0) AS ratio,
         1.96 * sqrt(pr / nullif(2 * r * r, 0) + ps_qr / nullif(2 * r * s, 0) + qs / nullif(2 * s * s, 0)) AS width
  FROM sums)
SELECT factor, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, CAST(c AS BIGINT) AS c, CAST(d AS BIGINT) AS d,
       CAST(a * d AS DOUBLE) / nullif(b * c, 0) AS crude_or, ratio AS adjusted_or,
       ratio * exp(-width) AS ci_low, ratio * exp(width) AS ci_high
FROM spread
