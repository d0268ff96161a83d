WITH gate AS (
  SELECT name, arg_max_null(monthly_threshold, rep_id) AS monthly FROM reps
  WHERE is_leader IS NULL AND unit = 'UNAU' GROUP BY name),
rows AS (
  SELECT l.*, l.participants[1].name AS principal FROM ledger l),
tagged AS (
  SELECT r.*, coalesce(contains(r.product, 'Vortexa'), false) AND g.name IS NOT NULL AND r.year IS NOT NULL AND r.month IS NOT NULL AS gated,
    g.monthly
  FROM rows r LEFT JOIN gate g ON g.name = r.principal),
monthly AS (
  SELECT principal, year, month, coalesce(sum((CASE WHEN amount IS NULL OR NOT isfinite(amount) OR isinf(amount) THEN NULL ELSE amount END)::DECIMAL(38,10)), 0) AS s
  FROM tagged WHERE gated GROUP BY principal, year, month),
quarterly AS (
  SELECT *, sum(s) OVER (PARTITION BY principal, year, (month - 1) // 3) AS q FROM monthly)
SELECT t.line_id, t.principal,
  CASE WHEN t.gated THEN coalesce(q.q::DOUBLE > 3.0 * t.monthly OR q.s::DOUBLE > t.monthly, false) ELSE true END AS eligible
FROM tagged t LEFT JOIN quarterly q ON q.principal = t.principal AND q.year = t.year AND q.month = t.month
