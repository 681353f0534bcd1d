SELECT response_id, ((('0x' || substr(md5('split:' || CAST(response_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75) AS is_train FROM survey_responses
