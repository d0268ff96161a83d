WITH crm_keys AS (
  SELECT src_ord, split_part(crm_invoice_no, ' ', 1) AS invoice_no,
    nullif(regexp_extract(title, 'OPCI-[0-9]+'), '') AS order_ref, unit, owner1, owner2, crm_invoice_no
  FROM crm_invoices)
SELECT src_ord, invoice_no, order_ref, unit, owner1, owner2 FROM crm_keys
