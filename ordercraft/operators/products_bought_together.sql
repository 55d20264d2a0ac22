-- DuckDB statement stating what the job returns; tables are registered as views.
-- Products that share an order, and how much more often than chance.
WITH items AS (SELECT DISTINCT order_id, product_id FROM warehouse_lines),
held AS (SELECT product_id, count(*) AS orders FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM items) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs JOIN held x ON x.product_id = product_a JOIN held y ON y.product_id = product_b
