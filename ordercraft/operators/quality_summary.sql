-- DuckDB statement stating what the job returns; tables are registered as views.
-- The one-row quality summary.
SELECT
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
  min(order_date) AS min_order_date,
  max(order_date) AS max_order_date,
  min(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS min_sales, max(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS max_sales, CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE) / count(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS avg_sales,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(sales) THEN NULL ELSE sales END IS NULL) AS BIGINT) AS sales_nulls,
  CAST(count(*) FILTER (WHERE CASE WHEN isnan(profit) THEN NULL ELSE profit END IS NULL) AS BIGINT) AS profit_nulls
FROM warehouse_lines
