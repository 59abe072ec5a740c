WITH first AS (
  SELECT *, round(CAST(unit_price AS DECIMAL(24,10)) * CAST(quantity AS DECIMAL(10,0)), 2)::DOUBLE AS revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at ASC, event_id ASC) AS rn
    FROM purchase_feed) WHERE rn = 1
),
hist AS (
  SELECT round(CAST(unit_price AS DECIMAL(24,10)) * CAST(quantity AS DECIMAL(10,0)), 2)::DOUBLE AS revenue
  FROM purchases
),
moments AS (SELECT avg(revenue) AS mu, stddev_samp(revenue) AS sd FROM hist),
scored AS (SELECT f.*, (f.revenue - m.mu) / nullif(m.sd, 0) AS z_raw FROM first f CROSS JOIN moments m)
SELECT event_id, transaction_id, customer, region, arrived_at, revenue, round(z_raw, 3) AS z
FROM scored WHERE abs(z_raw) > 2.0
