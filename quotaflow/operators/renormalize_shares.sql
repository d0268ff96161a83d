WITH r AS (
  SELECT line_id, CASE WHEN commission IS NULL OR NOT isfinite(commission) OR isinf(commission) THEN 0.0 ELSE commission END AS total, participants,
    coalesce(list_sum(list_transform(participants, lambda p: coalesce(p.share, 0.0))), 0.0) AS s
  FROM ledger WHERE participants IS NOT NULL),
k AS (SELECT *, s > 0 AND abs(s - 1.0) > 0.01 AS rescale FROM r),
n AS (
  SELECT line_id, total,
    list_transform(participants, lambda p: {'name': p.name, 'share': CASE WHEN rescale THEN p.share / s ELSE p.share END}) AS shares
  FROM k)
SELECT line_id, total AS commission,
  list_transform(shares, lambda p: {'name': p.name, 'share': p.share, 'commission': total * p.share}) AS participants
FROM n
