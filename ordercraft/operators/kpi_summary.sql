-- DuckDB statement stating what the job returns; tables are registered as views.
-- Headline figures over all rows.
SELECT
  coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_sales,
  coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_profit,
  CAST(count(*) AS BIGINT) AS total_orders,
  CASE WHEN count(*) > 0 THEN coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) / count(*) ELSE 0.0 END AS avg_order_value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM warehouse_lines
