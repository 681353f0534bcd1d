SELECT CAST(interview_ts AT TIME ZONE 'UTC' AS DATE) AS interview_date, CAST(count(*) AS BIGINT) AS n_responses,
  CAST(count_if("HeartDisease" = 'Yes') AS BIGINT) AS n_yes,
  CAST(count_if(epoch_us(received_ts) - epoch_us(interview_ts) >= 7 * 86400000000) AS BIGINT) AS n_late
FROM (SELECT * FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1) d GROUP BY 1
