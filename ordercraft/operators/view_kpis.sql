-- DuckDB statement stating what the job returns; tables are registered as views.
-- Headline figures for every saved view.
WITH views AS (
  SELECT view_id,
         NULLIF(category, '') AS f_category, NULLIF(region, '') AS f_region,
         NULLIF(segment, '') AS f_segment, NULLIF(month, '') AS f_month
  FROM dashboard_views
),
matched AS (
  SELECT v.view_id, w.*
  FROM views v
  JOIN warehouse_lines w
    ON (v.f_category IS NULL OR w.category = v.f_category)
   AND (v.f_region IS NULL OR w.region = v.f_region)
   AND (v.f_segment IS NULL OR w.segment = v.f_segment)
   AND (v.f_month IS NULL OR strftime(w.order_date, '%Y-%m') = v.f_month)
),
kpis AS (
  SELECT view_id, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_sales,
  coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_profit,
  CAST(count(*) AS BIGINT) AS total_orders,
  CASE WHEN count(*) > 0 THEN coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) / count(*) ELSE 0.0 END AS avg_order_value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM matched
  GROUP BY view_id
)
SELECT v.view_id,
       coalesce(k.total_sales, 0.0) AS total_sales, coalesce(k.total_profit, 0.0) AS total_profit,
       coalesce(k.total_orders, 0) AS total_orders, coalesce(k.avg_order_value, 0.0) AS avg_order_value,
       coalesce(k.unique_customers, 0) AS unique_customers
FROM views v LEFT JOIN kpis k ON k.view_id = v.view_id
