WITH people AS (
  SELECT response_id, lower(regexp_replace("HeartDisease", '^\s+|\s+$', '', 'g')) AS label, lower(regexp_replace("state_code", '^\s+|\s+$', '', 'g')) AS area, lower(regexp_replace("AgeCategory", '^\s+|\s+$', '', 'g')) AS age, lower(regexp_replace("Sex", '^\s+|\s+$', '', 'g')) AS gender
  FROM survey_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY area, age, gender, label ORDER BY md5('match:' || response_id)) - 1 AS number,
         count_if(label = 'yes') OVER (PARTITION BY area, age, gender) AS cases
  FROM people
  WHERE label IN ('yes', 'no') AND area IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL)
SELECT a.response_id AS case_id, b.response_id AS control_id, CAST(b.number // b.cases + 1 AS INTEGER) AS control_no
FROM numbered a JOIN numbered b ON a.area = b.area AND a.age = b.age AND a.gender = b.gender AND a.number = b.number % b.cases
WHERE a.label = 'yes' AND b.label = 'no' AND b.number < 4 * b.cases
