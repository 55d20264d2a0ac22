-- DuckDB statement stating what the job returns; tables are registered as views.
-- Earliest and latest order date.
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM warehouse_lines
