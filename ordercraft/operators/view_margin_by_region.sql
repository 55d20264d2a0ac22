-- DuckDB statement stating what the job returns; tables are registered as views.
-- Region chart for every saved view.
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
)
SELECT view_id, region, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS sales, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS profit,
       CASE WHEN coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) > 0 THEN 100.0 * coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) / coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) ELSE 0.0 END AS margin_pct
FROM matched
GROUP BY view_id, region
