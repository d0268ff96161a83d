WITH e AS (
  SELECT year, ((month - 1) // 3 + 1)::INT AS quarter, CASE WHEN NOT isfinite(fx_rate) THEN NULL ELSE fx_rate END AS fx,
    unnest(participants) AS p
  FROM ledger WHERE year IS NOT NULL AND month IS NOT NULL)
SELECT p.name AS rep, year, quarter,
  coalesce(sum((CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN NULL ELSE p.commission END)::DECIMAL(38,10)), 0)::DOUBLE AS commission_usd,
  coalesce(sum((CASE WHEN (CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN NULL ELSE p.commission END) * coalesce(fx, 0.0) IS NULL OR NOT isfinite((CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN NULL ELSE p.commission END) * coalesce(fx, 0.0)) OR isinf((CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN NULL ELSE p.commission END) * coalesce(fx, 0.0)) THEN NULL ELSE (CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN NULL ELSE p.commission END) * coalesce(fx, 0.0) END)::DECIMAL(38,10)), 0)::DOUBLE AS commission_pen
FROM e WHERE p.name IS NOT NULL GROUP BY 1, 2, 3
