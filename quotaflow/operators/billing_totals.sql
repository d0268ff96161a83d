WITH bill AS (
  SELECT *,
    CASE WHEN currency = 'PEN'
         THEN CASE WHEN amount_ex_tax IS NULL OR NOT isfinite(amount_ex_tax) OR billing_fx IS NULL OR NOT isfinite(billing_fx) OR billing_fx = 0
                   THEN NULL ELSE amount_ex_tax / billing_fx END
         ELSE CASE WHEN NOT isfinite(amount_ex_tax) THEN NULL ELSE amount_ex_tax END END AS line_usd
  FROM billing_lines WHERE invoice_no IS NOT NULL),
totals AS (
  SELECT invoice_no,
    coalesce(sum(line_usd::DECIMAL(38,10)), 0)::DOUBLE AS usd_total,
    arg_min(billing_status, src_ord) FILTER (WHERE billing_status IS NOT NULL) AS status,
    arg_min(billing_fx, src_ord) FILTER (WHERE billing_fx IS NOT NULL) AS rate,
    count(*) AS line_count
  FROM bill GROUP BY invoice_no)
SELECT invoice_no, usd_total, status, rate, line_count FROM totals
