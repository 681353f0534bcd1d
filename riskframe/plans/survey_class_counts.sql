SELECT "HeartDisease" AS label, CAST(count(*) AS BIGINT) AS n FROM survey_responses GROUP BY 1
