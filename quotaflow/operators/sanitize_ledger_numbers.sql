SELECT line_id, CASE WHEN amount IS NULL OR NOT isfinite(amount) OR isinf(amount) THEN 0.0 ELSE amount END AS amount, CASE WHEN margin IS NULL OR NOT isfinite(margin) OR isinf(margin) THEN 0.0 ELSE margin END AS margin, CASE WHEN adjusted IS NULL OR NOT isfinite(adjusted) OR isinf(adjusted) THEN 0.0 ELSE adjusted END AS adjusted,
  CASE WHEN difference IS NULL OR NOT isfinite(difference) OR isinf(difference) THEN 0.0 ELSE difference END AS difference, CASE WHEN fx_rate IS NULL OR NOT isfinite(fx_rate) OR isinf(fx_rate) THEN 0.0 ELSE fx_rate END AS fx_rate, CASE WHEN commission IS NULL OR NOT isfinite(commission) OR isinf(commission) THEN 0.0 ELSE commission END AS commission,
  CASE WHEN amount_ex_tax IS NULL OR NOT isfinite(amount_ex_tax) OR isinf(amount_ex_tax) THEN 0.0 ELSE amount_ex_tax END AS amount_ex_tax, CASE WHEN net_usd IS NULL OR NOT isfinite(net_usd) OR isinf(net_usd) THEN 0.0 ELSE net_usd END AS net_usd,
  list_transform(participants, lambda p: CASE WHEN p IS NULL THEN NULL ELSE
    {'name': p.name, 'share': CASE WHEN p.share IS NULL OR NOT isfinite(p.share) OR isinf(p.share) THEN 0.0 ELSE p.share END, 'commission': CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) OR isinf(p.commission) THEN 0.0 ELSE p.commission END} END) AS participants
FROM ledger
