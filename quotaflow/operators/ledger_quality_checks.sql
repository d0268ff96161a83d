SELECT 'no_participants' AS "check", line_id, invoice_no, customer, product, order_ref, amount, month, year FROM ledger WHERE (participants IS NULL OR len(participants) = 0)
UNION ALL
SELECT 'no_amount' AS "check", line_id, invoice_no, customer, product, order_ref, amount, month, year FROM ledger WHERE (amount IS NULL OR NOT isfinite(amount) OR amount = 0)
UNION ALL
SELECT 'no_product' AS "check", line_id, invoice_no, customer, product, order_ref, amount, month, year FROM ledger WHERE (product IS NULL OR product IN ('', '-'))
UNION ALL
SELECT 'no_margin' AS "check", line_id, invoice_no, customer, product, order_ref, amount, month, year FROM ledger WHERE (margin IS NULL OR NOT isfinite(margin))
UNION ALL
SELECT 'no_order_ref' AS "check", line_id, invoice_no, customer, product, order_ref, amount, month, year FROM ledger WHERE (order_ref IS NULL OR order_ref IN ('', '-'))
UNION ALL
SELECT 'no_participants_no_order_ref' AS "check", line_id, invoice_no, customer, product, order_ref, amount, month, year FROM ledger WHERE ((participants IS NULL OR len(participants) = 0) AND (order_ref IS NULL OR order_ref IN ('', '-')))
