WITH g AS (
  SELECT participants[1].name AS principal, year, ((month - 1) // 3 + 1)::INT AS quarter,
    coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 0 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 0 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 0 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 0 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m1, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 1 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 1 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 1 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 1 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m2, coalesce(sum((CASE WHEN CASE WHEN (month - 1) % 3 = 2 THEN amount END IS NULL OR NOT isfinite(CASE WHEN (month - 1) % 3 = 2 THEN amount END) OR isinf(CASE WHEN (month - 1) % 3 = 2 THEN amount END) THEN NULL ELSE CASE WHEN (month - 1) % 3 = 2 THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS m3
  FROM ledger
  WHERE coalesce(contains(lower(product), 'vortexa'), false) AND len(participants) > 0
    AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT principal, year, quarter, m1, m2, m3, m1 + m2 + m3 AS total FROM g
