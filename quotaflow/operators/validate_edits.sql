WITH known AS (SELECT DISTINCT line_id FROM ledger),
checked AS (
  SELECT e.edit_id, e.line_id,
    CASE WHEN k.line_id IS NULL THEN 'unknown_line'
         WHEN e.participants IS NOT NULL AND len(e.participants) = 0 THEN 'empty_participants'
         WHEN e.participants IS NOT NULL
              AND len(list_filter(e.participants, lambda p: p.share IS NULL OR p.share < 0 OR p.share > 2)) > 0
              THEN 'share_out_of_range'
         WHEN e.participants IS NOT NULL
              AND len(list_distinct(list_transform(e.participants, lambda p: p.name)))
                  < len(list_filter(list_transform(e.participants, lambda p: p.name), lambda n: n IS NOT NULL))
              THEN 'repeated_name'
    END AS reason
  FROM ledger_edits e LEFT JOIN known k ON k.line_id = e.line_id)
SELECT edit_id, line_id, reason IS NULL AS accepted, reason FROM checked
