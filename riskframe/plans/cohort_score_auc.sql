WITH u AS (SELECT sysBP AS s, "TenYearCHD" AS y FROM cohort_exams
           WHERE "TenYearCHD" IS NOT NULL AND sysBP IS NOT NULL AND NOT isnan(sysBP)),
g AS (SELECT s, count_if(y = 1) AS npos, count_if(y = 0) AS nneg FROM u GROUP BY s),
r AS (SELECT s, npos, nneg, coalesce(sum(nneg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(npos) AS BIGINT) AS n_pos, CAST(sum(nneg) AS BIGINT) AS n_neg,
  CASE WHEN sum(npos) > 0 AND sum(nneg) > 0 THEN sum(npos * (below + 0.5 * nneg)) / (sum(npos) * sum(nneg)) END AS auc_score FROM r
