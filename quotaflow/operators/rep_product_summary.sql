WITH r AS (SELECT name AS rep, arg_max_null(unit, rep_id) AS unit FROM reps GROUP BY name),
x AS (
  SELECT l.*, unnest(list_distinct(list_transform(participants, lambda p: p.name))) AS rep FROM ledger l WHERE year IS NOT NULL AND month IS NOT NULL),
g AS (
  SELECT x.rep, r.unit, x.year, ((x.month - 1) // 3 + 1)::INT AS quarter, x.product_family,
    coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 0 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 0 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 0 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 0 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m1, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 1 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 1 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 1 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 1 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m2, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 2 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 2 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 2 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 2 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m3
  FROM x JOIN r ON r.rep = x.rep
  GROUP BY 1, 2, 3, 4, 5)
SELECT rep, unit, year, quarter, product_family, m1, m2, m3, m1 + m2 + m3 AS total FROM g
