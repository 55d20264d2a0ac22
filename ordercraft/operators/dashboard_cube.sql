-- DuckDB statement stating what the job returns; tables are registered as views.
-- Headline figures of every selection of category, region, segment and month.
WITH lines AS (
  SELECT NULLIF(category, '') AS category, NULLIF(region, '') AS region, NULLIF(segment, '') AS segment,
         strftime(order_date, '%Y-%m') AS month, customer_id,
         TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10)) AS sales,
         TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10)) AS profit
  FROM warehouse_lines
)
SELECT category, region, segment, month,
       coalesce(CAST(sum(sales) AS DOUBLE), 0.0) AS total_sales,
       coalesce(CAST(sum(profit) AS DOUBLE), 0.0) AS total_profit,
       count(*) AS total_orders,
       coalesce(CAST(sum(sales) AS DOUBLE), 0.0) / count(*) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM lines
GROUP BY CUBE (category, region, segment, month)
HAVING (grouping(category) = 1 OR category IS NOT NULL) AND (grouping(region) = 1 OR region IS NOT NULL)
   AND (grouping(segment) = 1 OR segment IS NOT NULL) AND (grouping(month) = 1 OR month IS NOT NULL)
