-- DuckDB statement stating what the job returns; tables are registered as views.
-- Share of rows per product and customer ID.
SELECT 'product_id' AS column_name, product_id AS value,
       count(*) / (SELECT CAST(count(product_id) AS DOUBLE) FROM raw_order_lines) AS share
FROM raw_order_lines WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'customer_id', customer_id,
       count(*) / (SELECT CAST(count(customer_id) AS DOUBLE) FROM raw_order_lines)
FROM raw_order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
