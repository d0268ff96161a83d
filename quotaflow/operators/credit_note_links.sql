WITH erp AS (
  SELECT *,
    series || '-' || doc_no AS invoice_no,
    ref_series || '-' || ref_doc_no AS ref_invoice_no,
    CASE WHEN currency_code = '01'
         THEN CASE WHEN net_value IS NULL OR NOT isfinite(net_value) OR fx_rate IS NULL OR NOT isfinite(fx_rate) OR fx_rate = 0
                   THEN NULL ELSE net_value / fx_rate END
         ELSE CASE WHEN NOT isfinite(net_value) THEN NULL ELSE net_value END END AS net_usd
  FROM erp_documents),
docs AS (SELECT invoice_no, arg_max_null(doc_type, src_ord) AS doc_type FROM erp WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
notes AS (
  SELECT ref_invoice_no AS invoice_no, arg_max_null(invoice_no, src_ord) AS credit_note_no
  FROM erp WHERE doc_type = '07' AND ref_invoice_no IS NOT NULL GROUP BY ref_invoice_no),
first_status AS (
  SELECT invoice_no, arg_min(billing_status, src_ord) FILTER (WHERE billing_status IS NOT NULL) AS billing_status
  FROM billing_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
SELECT d.invoice_no, d.doc_type, n.credit_note_no,
  CASE WHEN n.credit_note_no IS NOT NULL AND n.credit_note_no <> '' THEN 'Factura - ' || n.credit_note_no
       WHEN d.doc_type = '07' THEN 'Nota Crédito'
       ELSE s.billing_status END AS status
FROM docs d LEFT JOIN notes n ON n.invoice_no = d.invoice_no LEFT JOIN first_status s ON s.invoice_no = d.invoice_no
