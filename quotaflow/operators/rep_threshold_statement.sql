WITH r AS (
  SELECT name AS rep, arg_max_null(monthly_threshold, rep_id) AS mt, arg_max_null(quarterly_threshold, rep_id) AS qt
  FROM reps WHERE unit = 'UNAU' GROUP BY name),
x AS (
  SELECT l.*, unnest(list_distinct(list_transform(participants, lambda p: p.name))) AS rep FROM ledger l
  WHERE year = 2026 AND coalesce(contains(lower(product), 'vortexa'), false)),
s AS (SELECT x.rep, x.month, coalesce(sum((CASE WHEN amount IS NULL OR NOT isfinite(amount) OR isinf(amount) THEN NULL ELSE amount END)::DECIMAL(38,10)), 0)::DOUBLE AS amount FROM x JOIN r ON r.rep = x.rep GROUP BY 1, 2),
months AS (
  SELECT r.rep, m.month, ((m.month - 1) // 3 + 1)::INT AS quarter, coalesce(s.amount, 0.0) AS amount,
    coalesce(r.mt, 0.0) AS mthr, coalesce(r.qt, 0.0) AS qthr
  FROM r CROSS JOIN (SELECT unnest(range(1, 7)) AS month) m LEFT JOIN s ON s.rep = r.rep AND s.month = m.month),
rows AS (
  SELECT rep, quarter, month::INT AS month, false AS is_total, amount, mthr AS threshold FROM months
  UNION ALL
  SELECT rep, quarter, NULL::INT, true, coalesce(sum((CASE WHEN amount IS NULL OR NOT isfinite(amount) OR isinf(amount) THEN NULL ELSE amount END)::DECIMAL(38,10)), 0)::DOUBLE, any_value(qthr) FROM months GROUP BY rep, quarter)
SELECT rep, 2026 AS year, quarter, month, is_total, amount, threshold, amount > threshold AS passed FROM rows
