WITH r AS (
  SELECT name AS rep, arg_max_null(unit, rep_id) AS rep_unit, arg_max_null(quarterly_threshold, rep_id) AS qt
  FROM reps GROUP BY name),
x AS (SELECT l.*, unnest(list_distinct(list_transform(participants, lambda p: p.name))) AS rep FROM ledger l WHERE year IS NOT NULL AND month IS NOT NULL),
y AS (
  SELECT x.*, r.rep_unit, r.qt, list_filter(x.participants, lambda p: p.name = x.rep) AS own
  FROM x JOIN r ON r.rep = x.rep),
z AS (
  SELECT *,
    coalesce(list_sum(list_transform(own, lambda p: CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN 0.0 ELSE p.commission END)), 0.0) AS c_usd,
    len(list_filter(own, lambda p: p.commission IS NOT NULL AND isfinite(p.commission) AND NOT isinf(p.commission))) > 0 AS c_any,
    CASE WHEN NOT isfinite(fx_rate) THEN NULL ELSE fx_rate END AS fx
  FROM y),
g AS (
  SELECT rep, year, ((month - 1) // 3 + 1)::INT AS quarter,
    coalesce(sum((CASE WHEN amount IS NULL OR NOT isfinite(amount) OR isinf(amount) THEN NULL ELSE amount END)::DECIMAL(38,10)), 0)::DOUBLE AS sales,
    coalesce(sum((CASE WHEN CASE WHEN product_family = 'Vortexa' THEN amount END IS NULL OR NOT isfinite(CASE WHEN product_family = 'Vortexa' THEN amount END) OR isinf(CASE WHEN product_family = 'Vortexa' THEN amount END) THEN NULL ELSE CASE WHEN product_family = 'Vortexa' THEN amount END END)::DECIMAL(38,10)), 0)::DOUBLE AS gated_sales,
    any_value(rep_unit) AS rep_unit, any_value(qt) AS qt,
    coalesce(sum((CASE WHEN CASE WHEN c_any THEN c_usd END IS NULL OR NOT isfinite(CASE WHEN c_any THEN c_usd END) OR isinf(CASE WHEN c_any THEN c_usd END) THEN NULL ELSE CASE WHEN c_any THEN c_usd END END)::DECIMAL(38,10)), 0)::DOUBLE AS commission_usd,
    coalesce(sum((CASE WHEN CASE WHEN c_any THEN c_usd * coalesce(fx, 0.0) END IS NULL OR NOT isfinite(CASE WHEN c_any THEN c_usd * coalesce(fx, 0.0) END) OR isinf(CASE WHEN c_any THEN c_usd * coalesce(fx, 0.0) END) THEN NULL ELSE CASE WHEN c_any THEN c_usd * coalesce(fx, 0.0) END END)::DECIMAL(38,10)), 0)::DOUBLE AS commission_pen
  FROM z GROUP BY 1, 2, 3)
SELECT rep, year, quarter, sales, gated_sales,
  CASE WHEN rep_unit = 'UNAU' THEN gated_sales > qt END AS passed, commission_usd, commission_pen
FROM g
