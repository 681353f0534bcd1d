SELECT * FROM survey_responses ORDER BY response_id LIMIT 20
