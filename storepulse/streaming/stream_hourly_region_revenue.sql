WITH first AS (
  SELECT *, round(CAST(unit_price AS DECIMAL(24,10)) * CAST(quantity AS DECIMAL(10,0)), 2)::DOUBLE AS revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at ASC, event_id ASC) AS rn
    FROM purchase_feed) WHERE rn = 1
)
SELECT region, date_trunc('hour', event_time) AS window_start,
  date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
  round(sum(CAST(revenue AS DECIMAL(24,2))), 2)::DOUBLE AS total_revenue, count(*)::BIGINT AS transaction_count
FROM first
WHERE event_time IS NOT NULL AND arrived_at <= event_time + INTERVAL 24 HOUR
GROUP BY 1, 2
