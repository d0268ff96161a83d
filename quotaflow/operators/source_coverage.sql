WITH erp AS (SELECT series || '-' || doc_no AS no, count(*) AS n FROM erp_documents GROUP BY 1),
known AS (SELECT DISTINCT order_ref FROM order_headers),
bill AS (
  SELECT invoice_no AS no, count(*) AS n, count(*) FILTER (WHERE order_ref IS NULL OR order_ref NOT IN (SELECT order_ref FROM known)) AS no_order,
    coalesce(sum((CASE WHEN currency = 'PEN'
      THEN CASE WHEN isfinite(amount_ex_tax) AND isfinite(billing_fx) AND billing_fx <> 0 THEN amount_ex_tax / billing_fx END
      ELSE CASE WHEN isfinite(amount_ex_tax) THEN amount_ex_tax END END)::DECIMAL(38,10)), 0)::DOUBLE AS usd
  FROM billing_lines GROUP BY 1),
crm AS (SELECT split_part(crm_invoice_no, ' ', 1) AS no, count(*) AS n FROM crm_invoices GROUP BY 1),
led AS (SELECT invoice_no AS no, count(*) AS n, coalesce(sum((CASE WHEN isfinite(commission) THEN commission END)::DECIMAL(38,10)), 0)::DOUBLE AS c FROM ledger GROUP BY 1),
every AS (SELECT no FROM erp UNION SELECT no FROM bill UNION SELECT no FROM crm UNION SELECT no FROM led)
SELECT e.no AS invoice_no, coalesce(erp.n, 0) AS erp_rows, coalesce(bill.n, 0) AS billing_rows, coalesce(crm.n, 0) AS crm_rows,
  coalesce(led.n, 0) AS ledger_rows,
  nullif(concat_ws(', ', CASE WHEN erp.n IS NULL THEN 'erp' END, CASE WHEN bill.n IS NULL THEN 'billing' END,
    CASE WHEN crm.n IS NULL THEN 'crm' END, CASE WHEN led.n IS NULL THEN 'ledger' END), '') AS missing,
  coalesce(bill.no_order, 0) AS no_order, coalesce(bill.usd, 0) AS billed_usd, coalesce(led.c, 0) AS commission
FROM every e LEFT JOIN erp ON e.no = erp.no LEFT JOIN bill ON e.no = bill.no LEFT JOIN crm ON e.no = crm.no LEFT JOIN led ON e.no = led.no
WHERE e.no IS NOT NULL
