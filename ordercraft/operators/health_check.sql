-- DuckDB statement stating what the job returns; tables are registered as views.
-- Rows, whether any, and rows from 2026-06-23 on.
SELECT CAST(count(*) AS BIGINT) AS total_rows, count(*) > 0 AS has_rows,
       CAST(count(*) FILTER (WHERE order_date >= DATE '2026-06-30' - INTERVAL 7 DAY) AS BIGINT) AS recent_rows
FROM warehouse_lines
