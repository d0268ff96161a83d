WITH wanted AS (SELECT DISTINCT line_id FROM ledger_edits WHERE line_id IS NOT NULL)
SELECT w.line_id, l.line_id IS NOT NULL AS found, l.invoice_no, l.customer, l.amount, l.commission, l.participants
FROM wanted w LEFT JOIN ledger l ON l.line_id = w.line_id
