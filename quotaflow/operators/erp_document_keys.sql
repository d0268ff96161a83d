WITH erp AS (
  SELECT *,
    series || '-' || doc_no AS invoice_no,
    ref_series || '-' || ref_doc_no AS ref_invoice_no,
    CASE WHEN currency_code = '01'
         THEN CASE WHEN net_value IS NULL OR NOT isfinite(net_value) OR fx_rate IS NULL OR NOT isfinite(fx_rate) OR fx_rate = 0
                   THEN NULL ELSE net_value / fx_rate END
         ELSE CASE WHEN NOT isfinite(net_value) THEN NULL ELSE net_value END END AS net_usd
  FROM erp_documents)
SELECT src_ord, invoice_no, ref_invoice_no, doc_type, net_usd,
  year(doc_date)::INT AS year, month(doc_date)::INT AS month, quarter(doc_date)::INT AS quarter,
  year(doc_date)::VARCHAR || '-Q' || quarter(doc_date)::VARCHAR AS period
FROM erp
