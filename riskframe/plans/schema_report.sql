SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type, true AS nullable
FROM information_schema.columns WHERE table_name IN ('survey_responses', 'cohort_exams')
