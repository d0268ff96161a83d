WITH stages AS (
  SELECT split_part(crm_invoice_no, ' ', 1) AS no, arg_max_null(stage, src_ord) AS stage
  FROM crm_invoices WHERE crm_invoice_no IS NOT NULL GROUP BY 1),
cancels AS (
  SELECT series || '-' || doc_no AS no, arg_max_null(ref_series || '-' || ref_doc_no, src_ord) AS ref
  FROM erp_documents WHERE series || '-' || doc_no IS NOT NULL GROUP BY 1),
looked AS (
  SELECT l.participants, coalesce(CASE WHEN isfinite(l.fx_rate) THEN l.fx_rate END, 0) AS rate,
    CASE WHEN l.doc_type = '07' THEN c.ref ELSE l.invoice_no END AS no
  FROM ledger l LEFT JOIN cancels c ON l.invoice_no = c.no),
entries AS (
  SELECT no, rate, unnest(participants) AS p FROM looked),
earned AS (
  SELECT p.name AS rep, coalesce(s.stage, '') AS stage, rate,
    CASE WHEN p.commission IS NULL OR NOT isfinite(p.commission) THEN 0 ELSE p.commission END AS c
  FROM entries e LEFT JOIN stages s ON e.no = s.no WHERE p.name IS NOT NULL)
SELECT rep,
  coalesce(sum(c::DECIMAL(38,10)) FILTER (WHERE stage = 'Commision Paid to Salesman'), 0)::DOUBLE AS paid,
  coalesce(sum(c::DECIMAL(38,10)) FILTER (WHERE stage = 'Collected'), 0)::DOUBLE AS due,
  coalesce(sum(c::DECIMAL(38,10)) FILTER (WHERE stage NOT IN ('Commision Paid to Salesman', 'Collected')), 0)::DOUBLE AS open,
  coalesce(sum((c * rate)::DECIMAL(38,10)) FILTER (WHERE stage = 'Collected'), 0)::DOUBLE AS due_pen
FROM earned GROUP BY rep
