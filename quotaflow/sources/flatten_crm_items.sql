WITH user_pages AS (
  SELECT page_no, from_json(body, '{"result": [{"ID": "VARCHAR", "NAME": "VARCHAR", "LAST_NAME": "VARCHAR"}]}').result AS users
  FROM crm_user_pages),
listed AS (SELECT page_no, unnest(users) AS u, generate_subscripts(users, 1) AS pos FROM user_pages),
directory AS (
  SELECT TRY_CAST(u.ID AS BIGINT) AS user_id, arg_max_null(u.NAME || ' ' || u.LAST_NAME, page_no * 1000000 + pos) AS name
  FROM listed WHERE TRY_CAST(u.ID AS BIGINT) IS NOT NULL GROUP BY 1),
item_pages AS (
  SELECT page_no, from_json(body, '{"result": {"items": [{"id": "BIGINT", "title": "VARCHAR", "accountNumber": "VARCHAR",
    "stageId": "VARCHAR", "begindate": "VARCHAR", "ufOwnerMain": "VARCHAR", "ufOwnerAlt": "VARCHAR",
    "ufUnitList": ["VARCHAR"]}]}}').result.items AS items
  FROM crm_item_pages),
items AS (SELECT page_no, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS item_pos FROM item_pages)
SELECT i.page_no, i.item_pos::INT AS item_pos, i.it.id AS crm_id, coalesce(i.it.title, '') AS title,
  coalesce(i.it.accountNumber, '') AS crm_invoice_no, i.it.begindate AS invoice_date,
  coalesce(CASE i.it.stageId WHEN 'SP9:NEW' THEN 'New Order' WHEN 'SP9:1' THEN 'Order Processed'
    WHEN 'SP9:2' THEN 'Invoice Sent to Customer' WHEN 'SP9:3' THEN 'Collected'
    WHEN 'SP9:4' THEN 'Commision Paid to Salesman' WHEN 'SP9:D' THEN 'TBD' ELSE i.it.stageId END, '') AS stage,
  coalesce(u1.name, '') AS owner1, coalesce(u2.name, '') AS owner2,
  coalesce(array_to_string(list_filter(list_transform(i.it.ufUnitList, lambda c: CASE c WHEN '5101' THEN 'UN AU'
    WHEN '5102' THEN 'UN AI' WHEN '5103' THEN 'UN VA' END), lambda x: x IS NOT NULL), ', '), '') AS unit
FROM items i
LEFT JOIN directory u1 ON u1.user_id::VARCHAR = i.it.ufOwnerMain AND i.it.ufOwnerMain <> '0'
LEFT JOIN directory u2 ON u2.user_id::VARCHAR = i.it.ufOwnerAlt AND i.it.ufOwnerAlt <> '0'
WHERE i.it.begindate IS NOT NULL AND split_part(i.it.begindate, 'T', 1) >= '2025-03-01'
