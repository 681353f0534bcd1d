WITH c AS (SELECT CAST(count_if(actual = 0 AND predicted = 0) AS BIGINT) AS tn, CAST(count_if(actual = 0 AND predicted = 1) AS BIGINT) AS fp,
  CAST(count_if(actual = 1 AND predicted = 0) AS BIGINT) AS fn, CAST(count_if(actual = 1 AND predicted = 1) AS BIGINT) AS tp FROM (SELECT response_id, state_code, CASE WHEN "HeartDisease" = 'Yes' THEN 1 ELSE 0 END AS actual,
  CASE WHEN "GenHealth" IN ('Fair', 'Poor') THEN 1 ELSE 0 END AS predicted
FROM survey_responses WHERE "HeartDisease" IN ('Yes', 'No')) r)
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
