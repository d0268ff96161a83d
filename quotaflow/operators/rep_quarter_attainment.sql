WITH r AS (
  SELECT name AS rep, arg_max_null(monthly_threshold, rep_id) AS monthly_threshold,
    arg_max_null(quarterly_threshold, rep_id) AS quarterly_threshold, arg_max_null(goal_threshold, rep_id) AS goal_threshold
  FROM reps WHERE unit = 'UNAU' GROUP BY name),
quarters AS (
  SELECT DISTINCT year, ((month - 1) // 3 + 1)::INT AS quarter FROM ledger WHERE year IS NOT NULL AND month IS NOT NULL),
x AS (
  SELECT l.*, unnest(list_distinct(list_transform(participants, lambda p: p.name))) AS rep FROM ledger l
  WHERE year IS NOT NULL AND month IS NOT NULL AND product_family = 'Vortexa'),
s AS (
  SELECT x.rep, x.year, ((x.month - 1) // 3 + 1)::INT AS quarter, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 0 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 0 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 0 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 0 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m1, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 1 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 1 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 1 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 1 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m2, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 2 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 2 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 2 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 2 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m3
  FROM x JOIN r ON r.rep = x.rep GROUP BY 1, 2, 3),
j AS (
  SELECT r.rep, q.year, q.quarter, coalesce(s.m1, 0.0) AS m1, coalesce(s.m2, 0.0) AS m2, coalesce(s.m3, 0.0) AS m3,
    r.monthly_threshold, r.quarterly_threshold, r.goal_threshold
  FROM r CROSS JOIN quarters q LEFT JOIN s ON s.rep = r.rep AND s.year = q.year AND s.quarter = q.quarter)
SELECT rep, year, quarter, m1, m2, m3, m1 + m2 + m3 AS total, monthly_threshold, quarterly_threshold, goal_threshold,
  coalesce(m1 + m2 + m3 > quarterly_threshold, false) AS passed
FROM j
