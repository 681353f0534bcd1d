SELECT * FROM survey_responses WHERE "HeartDisease" = 'Yes'
