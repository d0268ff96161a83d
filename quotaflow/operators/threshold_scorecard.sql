WITH r AS (
  SELECT name AS rep, arg_max_null(monthly_threshold, rep_id) AS mt FROM reps
  WHERE is_leader IS NULL AND unit = 'UNAU' GROUP BY name),
grid AS (SELECT rep, mt, q AS quarter FROM r CROSS JOIN (VALUES (1), (2)) v(q)),
s AS (
  SELECT participants[1].name AS rep, ((month - 1) // 3 + 1) AS quarter,
    coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 0 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 0 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 0 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 0 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m1, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 1 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 1 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 1 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 1 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m2, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 2 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 2 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 2 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 2 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m3
  FROM ledger
  WHERE year = 2026 AND month IS NOT NULL AND coalesce(contains(lower(product), 'vortexa'), false)
  GROUP BY 1, 2),
j AS (
  SELECT g.rep, g.quarter, coalesce(s.m1, 0.0) AS m1, coalesce(s.m2, 0.0) AS m2, coalesce(s.m3, 0.0) AS m3,
    coalesce(g.mt, 0.0) AS monthly
  FROM grid g LEFT JOIN s ON s.rep = g.rep AND s.quarter = g.quarter)
SELECT rep, 2026 AS year, quarter::INT AS quarter, m1, m2, m3, m1 + m2 + m3 AS total, monthly, 3.0 * monthly AS quarterly,
  (m1 + m2 + m3) > 3.0 * monthly OR m1 > monthly OR m2 > monthly OR m3 > monthly AS passed
FROM j
