SELECT "AgeCategory" AS age_band,
  TRY_CAST(nullif(regexp_extract("AgeCategory", '^\s*([0-9]+)', 1), '') AS INTEGER) AS lower_age,
  CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if("HeartDisease" = 'Yes') AS BIGINT) AS n_yes,
  CAST(count_if("HeartDisease" = 'No') AS BIGINT) AS n_no,
  CAST(count_if("HeartDisease" = 'Yes') AS DOUBLE) / nullif(count_if("HeartDisease" = 'Yes') + count_if("HeartDisease" = 'No'), 0) AS yes_share
FROM survey_responses GROUP BY 1
