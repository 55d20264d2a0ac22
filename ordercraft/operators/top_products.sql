-- DuckDB statement stating what the job returns; tables are registered as views.
-- Ten best-selling products.
WITH firsts AS (
  SELECT product_name, category,
         row_number() OVER (PARTITION BY product_name ORDER BY row_id NULLS LAST, category COLLATE "C" NULLS LAST) AS rn
  FROM warehouse_lines
),
sums AS (
  SELECT product_name, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS sales, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS profit, CAST(count(*) AS BIGINT) AS rows
  FROM warehouse_lines
  GROUP BY product_name
),
products AS (
  SELECT s.product_name, f.category, s.sales, s.profit, s.rows, CASE WHEN s.sales > 0 THEN 100.0 * s.profit / s.sales ELSE 0.0 END AS margin_pct
  FROM sums s JOIN firsts f ON f.product_name IS NOT DISTINCT FROM s.product_name AND f.rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_name COLLATE "C" NULLS LAST) AS INTEGER) AS rank,
       product_name, category, sales, profit, rows, margin_pct
FROM products
ORDER BY rank
LIMIT 10
