WITH latest AS (
  SELECT *, round(CAST(unit_price AS DECIMAL(24,10)) * CAST(quantity AS DECIMAL(10,0)), 2)::DOUBLE AS revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, event_id DESC) AS rn
    FROM purchase_feed) WHERE rn = 1
)
SELECT customer, round(sum(CAST(revenue AS DECIMAL(24,2))), 2)::DOUBLE AS total_spending,
  count(*)::BIGINT AS transaction_count FROM latest GROUP BY customer
