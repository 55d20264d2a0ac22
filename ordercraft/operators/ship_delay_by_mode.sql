-- DuckDB statement stating what the job returns; tables are registered as views.
-- Shipping delay per ship mode.
SELECT ship_mode, CAST(count(*) AS BIGINT) AS rows, CAST(count(ship_date) AS BIGINT) AS shipped_rows,
       CAST(count(*) FILTER (WHERE ship_date - order_date < 0) AS BIGINT) AS shipped_before_order,
       CAST(sum(CASE WHEN ship_date - order_date >= 0 THEN ship_date - order_date END) AS DOUBLE)
         / count(CASE WHEN ship_date - order_date >= 0 THEN 1 END) AS avg_delay_days,
       CAST(max(CASE WHEN ship_date - order_date >= 0 THEN ship_date - order_date END) AS INTEGER) AS max_delay_days
FROM warehouse_lines
GROUP BY ship_mode
