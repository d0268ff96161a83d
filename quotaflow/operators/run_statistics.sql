SELECT count(*) AS rows,
  count(*) FILTER (WHERE len(participants) = 1 AND participants[1].share = 1.0) AS single_full
FROM ledger
