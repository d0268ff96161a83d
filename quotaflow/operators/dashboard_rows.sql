SELECT line_id, shared_deal, product, product_family, customer, amount, month, doc_date, participants, year
FROM ledger
WHERE len(list_filter(participants, lambda p: p.name = 'Mauro Castrejón')) > 0
  AND month IN (4, 5, 6) AND year = 2025
