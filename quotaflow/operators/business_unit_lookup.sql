WITH crm_keys AS (
  SELECT src_ord, split_part(crm_invoice_no, ' ', 1) AS invoice_no,
    nullif(regexp_extract(title, 'OPCI-[0-9]+'), '') AS order_ref, unit, owner1, owner2, crm_invoice_no
  FROM crm_invoices)
SELECT invoice_no, arg_max_null(unit, src_ord) AS unit FROM crm_keys WHERE invoice_no IS NOT NULL GROUP BY invoice_no
