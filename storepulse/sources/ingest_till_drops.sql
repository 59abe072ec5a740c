WITH lines AS (
  SELECT *, regexp_replace(id, '^\s+|\s+$', '', 'g') AS t_id,
    regexp_replace(unit_price, '^\s+|\s+$', '', 'g') AS t_price,
    regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS t_qty,
    regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t_ts
  FROM till_drops
  WHERE NOT (coalesce(id = 'id', false) AND coalesce(transaction_id = 'transaction_id', false)
    AND coalesce(customer = 'customer', false) AND coalesce(region = 'region', false)
    AND coalesce(category = 'category', false) AND coalesce(unit_price = 'unit_price', false)
    AND coalesce(quantity = 'quantity', false) AND coalesce(timestamp = 'timestamp', false)
    AND coalesce(payment_method = 'payment_method', false))
),
valid AS (
  SELECT TRY_CAST(t_id AS BIGINT) AS id, transaction_id, customer, region, category,
    TRY_CAST(t_price AS DOUBLE) AS unit_price, TRY_CAST(t_qty AS INTEGER) AS quantity, t_ts AS timestamp,
    payment_method, file_name, line_no
  FROM lines
  WHERE regexp_full_match(t_id, '[0-9]+') AND TRY_CAST(t_id AS BIGINT) IS NOT NULL
    AND regexp_full_match(t_price, '-?[0-9]+([.][0-9]{1,4})?')
    AND regexp_full_match(t_qty, '-?[0-9]+') AND TRY_CAST(t_qty AS INTEGER) IS NOT NULL
    AND regexp_full_match(t_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(t_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT id, transaction_id, customer, region, category, unit_price, quantity, timestamp, payment_method, file_name, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(file_name LIKE '%-resend.csv', false), file_name, line_no) AS rn FROM valid)
WHERE rn = 1
