SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
