WITH x AS (
  SELECT *, CASE WHEN NOT isfinite(amount_ex_tax) THEN NULL ELSE amount_ex_tax END AS amt,
    CASE WHEN NOT isfinite(fx_rate) THEN NULL ELSE fx_rate END AS rate,
    CASE WHEN NOT isfinite(net_usd) THEN NULL ELSE net_usd END AS net
  FROM ledger),
y AS (SELECT *, CASE WHEN currency = 'USD' THEN amt WHEN rate IS NULL OR rate = 0 THEN amt ELSE amt / rate END AS usd FROM x)
SELECT line_id,
  CASE WHEN status IS NULL OR status = '' THEN net
       WHEN doc_type = '07' THEN CASE WHEN amt IS NULL OR amt = 0 THEN -abs(net) ELSE -abs(usd) END
       ELSE usd END AS report_amount,
  CASE WHEN contains(status, 'Nota Crédito') THEN -abs(net)
       WHEN status IS NULL OR status = '' THEN net
       ELSE usd END AS statement_amount
FROM y
