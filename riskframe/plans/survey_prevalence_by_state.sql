SELECT r.state_code, s.state_name, s.region, s.adult_population, r.n_rows, r.n_yes, r.n_no,
  CAST(r.n_yes AS DOUBLE) / nullif(r.n_yes + r.n_no, 0) AS yes_share,
  r.n_rows * 100000.0 / s.adult_population AS per_100k
FROM (SELECT state_code, CAST(count(*) AS BIGINT) AS n_rows,
             CAST(count_if("HeartDisease" = 'Yes') AS BIGINT) AS n_yes,
             CAST(count_if("HeartDisease" = 'No') AS BIGINT) AS n_no
      FROM survey_responses GROUP BY state_code) r
LEFT JOIN survey_states s ON r.state_code = s.state_code
