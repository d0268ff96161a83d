WITH crm_keys AS (
  SELECT src_ord, split_part(crm_invoice_no, ' ', 1) AS invoice_no,
    nullif(regexp_extract(title, 'OPCI-[0-9]+'), '') AS order_ref, unit, owner1, owner2, crm_invoice_no
  FROM crm_invoices),
conflicted AS (
  SELECT order_ref FROM crm_keys WHERE order_ref IS NOT NULL GROUP BY order_ref
  HAVING count(DISTINCT owner1) > 1 OR count(DISTINCT owner2) > 1)
SELECT src_ord, order_ref, crm_invoice_no, owner1, owner2 FROM crm_keys WHERE order_ref IN (SELECT order_ref FROM conflicted)
