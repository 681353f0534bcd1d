SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE WHEN column_name = 'HeartDisease' THEN 'label'
       WHEN column_name IN ('response_id', 'state_code', 'interview_ts', 'received_ts') THEN 'excluded'
       WHEN data_type = 'VARCHAR' THEN 'categorical' WHEN data_type = 'DOUBLE' THEN 'numeric' ELSE 'excluded' END AS role
FROM information_schema.columns WHERE table_name = 'survey_responses'
