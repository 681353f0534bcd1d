SELECT response_id, CASE WHEN "HeartDisease" = 'Yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM survey_responses WHERE "HeartDisease" IN ('Yes', 'No')
