WITH crm_keys AS (
  SELECT src_ord, split_part(crm_invoice_no, ' ', 1) AS invoice_no,
    nullif(regexp_extract(title, 'OPCI-[0-9]+'), '') AS order_ref, unit, owner1, owner2, crm_invoice_no
  FROM crm_invoices)
SELECT order_ref, arg_max_null(owner1, src_ord) AS owner1, arg_max_null(owner2, src_ord) AS owner2
FROM crm_keys WHERE order_ref IS NOT NULL GROUP BY order_ref
