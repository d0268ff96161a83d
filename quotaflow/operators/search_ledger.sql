WITH hits AS (
  SELECT line_id, doc_date, invoice_no, customer, product, order_ref FROM ledger
  WHERE coalesce(regexp_matches(customer, 'marbán', 'i'), false)
     OR coalesce(regexp_matches(shared_deal, 'marbán', 'i'), false)
     OR coalesce(regexp_matches(product, 'marbán', 'i'), false)
     OR coalesce(regexp_matches(invoice_no, 'marbán', 'i'), false)
     OR coalesce(regexp_matches(order_ref, 'marbán', 'i'), false)
     OR coalesce(len(list_filter(participants, lambda p: regexp_matches(p.name, 'marbán', 'i'))) > 0, false))
SELECT *, count(*) OVER () AS total FROM hits
