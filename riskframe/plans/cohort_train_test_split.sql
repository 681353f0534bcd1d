SELECT participant_id, ((('0x' || substr(md5('split:' || CAST(participant_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 75) AS is_train FROM cohort_exams
