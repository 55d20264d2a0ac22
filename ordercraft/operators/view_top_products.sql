-- DuckDB statement stating what the job returns; tables are registered as views.
-- Ten best-selling products of every saved view.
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
firsts AS (
  SELECT view_id, product_name, category,
         row_number() OVER (PARTITION BY view_id, product_name ORDER BY row_id NULLS LAST, category COLLATE "C" NULLS LAST) AS rn
  FROM matched
),
sums AS (
  SELECT view_id, product_name, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS sales, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS profit, CAST(count(*) AS BIGINT) AS rows
  FROM matched
  GROUP BY view_id, product_name
),
ranked AS (
  SELECT s.view_id,
         CAST(row_number() OVER (PARTITION BY s.view_id ORDER BY s.sales DESC, s.product_name COLLATE "C" NULLS LAST) AS INTEGER) AS rank,
         s.product_name, f.category, s.sales, s.profit, s.rows,
         CASE WHEN s.sales > 0 THEN 100.0 * s.profit / s.sales ELSE 0.0 END AS margin_pct
  FROM sums s JOIN firsts f
    ON f.view_id = s.view_id AND f.product_name IS NOT DISTINCT FROM s.product_name AND f.rn = 1
)
SELECT * FROM ranked WHERE rank <= 10
