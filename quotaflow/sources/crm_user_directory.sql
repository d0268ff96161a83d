WITH pages AS (
  SELECT page_no, from_json(body, '{"result": [{"ID": "VARCHAR", "NAME": "VARCHAR", "LAST_NAME": "VARCHAR"}]}').result AS users
  FROM crm_user_pages),
listed AS (
  SELECT page_no, unnest(users) AS u, generate_subscripts(users, 1) AS pos FROM pages)
SELECT TRY_CAST(u.ID AS BIGINT) AS user_id, arg_max_null(u.NAME || ' ' || u.LAST_NAME, page_no * 1000000 + pos) AS name
FROM listed WHERE TRY_CAST(u.ID AS BIGINT) IS NOT NULL GROUP BY 1
