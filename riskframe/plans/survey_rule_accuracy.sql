SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(actual = predicted) AS BIGINT) AS correct,
  CAST(count_if(actual = predicted) AS DOUBLE) / nullif(count(*), 0) AS accuracy FROM (SELECT response_id, state_code, CASE WHEN "HeartDisease" = 'Yes' THEN 1 ELSE 0 END AS actual,
  CASE WHEN "GenHealth" IN ('Fair', 'Poor') THEN 1 ELSE 0 END AS predicted
FROM survey_responses WHERE "HeartDisease" IN ('Yes', 'No')) r
