-- DuckDB statement stating what the job returns; tables are registered as views.
-- Distinct customers and products.
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers, CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM warehouse_lines
