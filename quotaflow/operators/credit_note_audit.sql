WITH erp AS (
  SELECT *,
    series || '-' || doc_no AS invoice_no,
    ref_series || '-' || ref_doc_no AS ref_invoice_no,
    CASE WHEN currency_code = '01'
         THEN CASE WHEN net_value IS NULL OR NOT isfinite(net_value) OR fx_rate IS NULL OR NOT isfinite(fx_rate) OR fx_rate = 0
                   THEN NULL ELSE net_value / fx_rate END
         ELSE CASE WHEN NOT isfinite(net_value) THEN NULL ELSE net_value END END AS net_usd
  FROM erp_documents),
joined AS (
  SELECT e.src_ord AS erp_ord, b.src_ord AS bill_ord, e.invoice_no, e.ref_invoice_no, e.doc_type, e.doc_date,
    e.net_usd, e.fx_rate, b.order_ref, b.product, b.currency, b.amount_ex_tax, b.raw_margin,
    CASE WHEN b.currency = 'USD'
         THEN CASE WHEN NOT isfinite(b.amount_ex_tax) THEN NULL ELSE b.amount_ex_tax END
         ELSE CASE WHEN b.amount_ex_tax IS NULL OR NOT isfinite(b.amount_ex_tax) OR e.fx_rate IS NULL OR NOT isfinite(e.fx_rate) OR e.fx_rate = 0
                   THEN NULL ELSE b.amount_ex_tax / e.fx_rate END END AS amt
  FROM erp e LEFT JOIN billing_lines b ON b.invoice_no = e.invoice_no),
lines AS (
  SELECT *,
    erp_ord::VARCHAR || ':' || coalesce(bill_ord::VARCHAR, '') AS line_id,
    CASE WHEN doc_type = '07' THEN CASE WHEN amt IS NOT NULL AND amt <> 0 THEN -abs(amt) ELSE -abs(net_usd) END
         ELSE amt END AS amount
  FROM joined),
totals AS (SELECT invoice_no, coalesce(sum((CASE WHEN amount IS NULL OR NOT isfinite(amount) OR isinf(amount) THEN NULL ELSE amount END)::DECIMAL(38,10)), 0)::DOUBLE AS total FROM lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
notes AS (
  SELECT l.line_id, l.invoice_no, l.ref_invoice_no, l.amount, t.invoice_no IS NOT NULL AS found,
    CASE WHEN t.invoice_no IS NOT NULL AND l.amount IS NOT NULL THEN round_even(abs(t.total + l.amount) * 100, 0) / 100 END AS residual
  FROM lines l LEFT JOIN totals t ON t.invoice_no = l.ref_invoice_no WHERE l.doc_type = '07')
SELECT line_id, invoice_no, ref_invoice_no, amount, found, residual, (NOT found) OR coalesce(residual > 0, false) AS is_issue
FROM notes
