-- DuckDB statement stating what the job returns; tables are registered as views.
-- Per-customer figures.
WITH names AS (
  SELECT customer_id, customer_name,
         row_number() OVER (PARTITION BY customer_id ORDER BY row_id NULLS LAST, customer_name COLLATE "C") AS rn
  FROM warehouse_lines
  WHERE customer_name IS NOT NULL AND customer_name <> ''
),
segs AS (
  SELECT customer_id, segment,
         row_number() OVER (PARTITION BY customer_id ORDER BY row_id NULLS LAST, segment COLLATE "C" NULLS LAST) AS rn
  FROM warehouse_lines
),
sums AS (
  SELECT customer_id, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_revenue, CAST(count(*) AS BIGINT) AS purchases,
         coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_profit, CAST(coalesce(date_diff('day', min(order_date), max(order_date)), 0) AS INTEGER) AS days_active
  FROM warehouse_lines
  GROUP BY customer_id
),
customers AS (
  SELECT s.customer_id, coalesce(n.customer_name, s.customer_id) AS customer_name, g.segment,
         s.total_revenue, s.purchases, s.total_revenue / s.purchases AS avg_purchase_value,
         s.total_profit, s.days_active
  FROM sums s
  LEFT JOIN names n ON n.customer_id = s.customer_id AND n.rn = 1
  JOIN segs g ON g.customer_id = s.customer_id AND g.rn = 1
)
SELECT * FROM customers
