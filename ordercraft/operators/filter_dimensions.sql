-- DuckDB statement stating what the job returns; tables are registered as views.
-- No filter chosen: every row.
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
FROM warehouse_lines
