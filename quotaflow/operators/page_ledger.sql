SELECT * FROM (
  SELECT row_number() OVER (ORDER BY doc_date DESC NULLS LAST, line_id ASC)::INT AS position,
    line_id, doc_date, invoice_no, customer, product, amount, count(*) OVER () AS total
  FROM ledger)
WHERE position <= 100
