WITH f AS (
  SELECT line_id,
    coalesce(isfinite(amount) AND amount < 0, false) AS neg_amount,
    coalesce(isfinite(adjusted) AND adjusted < 0, false) AS neg_adjusted,
    coalesce(isfinite(difference) AND difference < 0, false) AS neg_difference,
    coalesce(isfinite(margin) AND margin = 0, false) AS zero_margin,
    coalesce(isfinite(margin) AND margin < 0.22, false) AS under_target,
    coalesce(contains(lower(product), 'proy-'), false) AS project,
    coalesce(contains(lower(product), 'serv-'), false) AS service
  FROM ledger)
SELECT *, neg_amount OR neg_adjusted OR neg_difference OR zero_margin OR under_target OR project OR service AS any_flag FROM f
