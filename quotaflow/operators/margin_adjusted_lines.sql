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
raw AS (SELECT *, CASE WHEN NOT isfinite(raw_margin) THEN NULL ELSE raw_margin END AS raw0 FROM lines),
donor AS (
  SELECT invoice_no AS ref, raw0 AS donor_raw FROM (
    SELECT invoice_no, raw0, row_number() OVER (PARTITION BY invoice_no ORDER BY erp_ord DESC, bill_ord DESC NULLS LAST) AS rn
    FROM raw WHERE invoice_no IS NOT NULL) WHERE rn = 1),
inherited AS (
  SELECT r.*, CASE WHEN r.doc_type = '07' AND (r.raw0 IS NULL OR r.raw0 = 0) AND d.ref IS NOT NULL THEN d.donor_raw ELSE r.raw0 END AS raw1
  FROM raw r LEFT JOIN donor d ON d.ref = r.ref_invoice_no),
margins AS (
  SELECT *, CASE WHEN contains(product, 'Serv-') THEN 0.22::DOUBLE ELSE least(coalesce(raw1, 0.0), 0.22::DOUBLE) END AS margin
  FROM inherited),
adjusted AS (
  SELECT *, CASE WHEN margin >= 0.22::DOUBLE THEN amount ELSE amount * margin / 0.22::DOUBLE END AS adjusted FROM margins)
SELECT line_id, raw1 AS raw_margin, margin, amount, adjusted, adjusted - amount AS difference FROM adjusted
