SELECT response_id, actual, predicted FROM (SELECT response_id, state_code, CASE WHEN "HeartDisease" = 'Yes' THEN 1 ELSE 0 END AS actual,
  CASE WHEN "GenHealth" IN ('Fair', 'Poor') THEN 1 ELSE 0 END AS predicted
FROM survey_responses WHERE "HeartDisease" IN ('Yes', 'No')) r WHERE actual = predicted
