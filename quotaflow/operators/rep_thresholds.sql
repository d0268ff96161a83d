WITH r AS (SELECT *, monthly_target * threshold_pct / 100.0 AS m FROM reps),
t AS (SELECT *, 3.0 * m AS q FROM r)
SELECT rep_id, name, m AS monthly, q AS quarterly, m AS goal,
  (coalesce(abs(monthly_threshold - m) > 1e-9 * abs(m), false) OR (monthly_threshold IS NULL AND m IS NOT NULL)) OR (coalesce(abs(quarterly_threshold - q) > 1e-9 * abs(q), false) OR (quarterly_threshold IS NULL AND q IS NOT NULL)) OR (coalesce(abs(goal_threshold - m) > 1e-9 * abs(m), false) OR (goal_threshold IS NULL AND m IS NOT NULL)) AS stale
FROM t
