SELECT DISTINCT facet, value FROM (
  SELECT 'product' AS facet, product_family AS value FROM ledger WHERE product_family IS NOT NULL AND product_family <> ''
  UNION ALL
  SELECT 'participant', p.name FROM (SELECT unnest(participants) AS p FROM ledger) WHERE p.name IS NOT NULL AND p.name <> ''
  UNION ALL
  SELECT 'year', year::VARCHAR FROM ledger WHERE year IS NOT NULL
  UNION ALL
  SELECT 'year', y FROM (VALUES ('2026'), ('2025')) v(y) WHERE NOT EXISTS (SELECT 1 FROM ledger WHERE year IS NOT NULL))
