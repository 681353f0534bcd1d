SELECT CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS tpr, CAST(tn AS DOUBLE) / nullif(tn + fp, 0) AS tnr, (CAST(tp AS DOUBLE) / nullif(tp + fn, 0) + CAST(tn AS DOUBLE) / nullif(tn + fp, 0)) / 2 AS auc_hard FROM (SELECT CAST(count_if(actual = 0 AND predicted = 0) AS BIGINT) AS tn, CAST(count_if(actual = 0 AND predicted = 1) AS BIGINT) AS fp,
  CAST(count_if(actual = 1 AND predicted = 0) AS BIGINT) AS fn, CAST(count_if(actual = 1 AND predicted = 1) AS BIGINT) AS tp FROM (SELECT response_id, state_code, CASE WHEN "HeartDisease" = 'Yes' THEN 1 ELSE 0 END AS actual,
  CASE WHEN "GenHealth" IN ('Fair', 'Poor') THEN 1 ELSE 0 END AS predicted
FROM survey_responses WHERE "HeartDisease" IN ('Yes', 'No')) r) c
