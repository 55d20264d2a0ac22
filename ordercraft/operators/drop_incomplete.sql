-- DuckDB statement stating what the job returns; tables are registered as views.
-- Rows with all model columns present.
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
FROM warehouse_lines
WHERE CASE WHEN isnan(sales) THEN NULL ELSE sales END IS NOT NULL AND quantity IS NOT NULL AND CASE WHEN isnan(discount) THEN NULL ELSE discount END IS NOT NULL AND CASE WHEN isnan(profit) THEN NULL ELSE profit END IS NOT NULL
