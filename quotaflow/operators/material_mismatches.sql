WITH erp AS (
  SELECT *,
    series || '-' || doc_no AS invoice_no,
    ref_series || '-' || ref_doc_no AS ref_invoice_no,
    CASE WHEN currency_code = '01'
         THEN CASE WHEN net_value IS NULL OR NOT isfinite(net_value) OR fx_rate IS NULL OR NOT isfinite(fx_rate) OR fx_rate = 0
                   THEN NULL ELSE net_value / fx_rate END
         ELSE CASE WHEN NOT isfinite(net_value) THEN NULL ELSE net_value END END AS net_usd
  FROM erp_documents),
bill AS (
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
  FROM bill GROUP BY invoice_no),
rec AS (
  SELECT e.src_ord, e.invoice_no, e.net_usd AS erp_usd, t.usd_total AS billing_usd,
    CASE WHEN NOT isfinite(e.fx_rate) THEN NULL ELSE e.fx_rate END AS erp_fx,
    CASE WHEN NOT isfinite(t.rate) THEN NULL ELSE t.rate END AS billing_fx
  FROM erp e JOIN totals t ON t.invoice_no = e.invoice_no),
diffs AS (
  SELECT *, round_even(abs(abs(erp_usd) - abs(billing_usd)) * 100, 0) / 100 AS amount_diff,
    round_even(abs(erp_fx - billing_fx) * 100, 0) / 100 AS fx_diff
  FROM rec)
SELECT src_ord, invoice_no, erp_usd, billing_usd, amount_diff FROM diffs
WHERE coalesce(amount_diff, 0) > 0.01 AND coalesce(billing_usd, 0) >= 0
