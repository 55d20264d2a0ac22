-- DuckDB statement stating what the job returns; tables are registered as views.
-- Per product: figures and mean predicted profit.
WITH complete AS (
  SELECT * FROM warehouse_lines WHERE CASE WHEN isnan(sales) THEN NULL ELSE sales END IS NOT NULL AND quantity IS NOT NULL AND CASE WHEN isnan(discount) THEN NULL ELSE discount END IS NOT NULL AND CASE WHEN isnan(profit) THEN NULL ELSE profit END IS NOT NULL
),
m AS (
  SELECT count(*) AS n,
         avg(sales) AS ms, avg(quantity) AS mq, avg(discount) AS md, avg(profit) AS mp,
         covar_pop(sales, sales) AS ss, covar_pop(sales, quantity) AS sq, covar_pop(sales, discount) AS sd,
         covar_pop(quantity, quantity) AS qq, covar_pop(quantity, discount) AS qd, covar_pop(discount, discount) AS dd,
         covar_pop(sales, profit) AS sp, covar_pop(quantity, profit) AS qp, covar_pop(discount, profit) AS dp
  FROM complete
),
det AS (
  SELECT *,
         ss * (qq * dd - qd * qd) - sq * (sq * dd - qd * sd) + sd * (sq * qd - qq * sd) AS d0,
         sp * (qq * dd - qd * qd) - sq * (qp * dd - qd * dp) + sd * (qp * qd - qq * dp) AS d1,
         ss * (qp * dd - dp * qd) - sp * (sq * dd - qd * sd) + sd * (sq * dp - qp * sd) AS d2,
         ss * (qq * dp - qd * qp) - sq * (sq * dp - qp * sd) + sp * (sq * qd - qq * sd) AS d3
  FROM m
),
fit AS (
  SELECT n, d1 / d0 AS b1, d2 / d0 AS b2, d3 / d0 AS b3,
         mp - (d1 / d0) * ms - (d2 / d0) * mq - (d3 / d0) * md AS b0
  FROM det
),
firsts AS (
  SELECT product_name, category,
         row_number() OVER (PARTITION BY product_name ORDER BY row_id NULLS LAST, category COLLATE "C" NULLS LAST) AS rn
  FROM warehouse_lines
),
pred AS (
  SELECT w.*, f.b0 + f.b1 * CASE WHEN isnan(w.sales) THEN NULL ELSE w.sales END + f.b2 * CAST(w.quantity AS DOUBLE) + f.b3 * CASE WHEN isnan(w.discount) THEN NULL ELSE w.discount END AS p
  FROM warehouse_lines w CROSS JOIN fit f
),
sums AS (
  SELECT product_name, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS sales, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS profit, CAST(count(*) AS BIGINT) AS rows,
         CAST(sum(TRY_CAST(CASE WHEN isnan(p) THEN NULL ELSE p END AS DECIMAL(38, 10))) AS DOUBLE) / count(p) AS avg_predicted_profit
  FROM pred
  GROUP BY product_name
)
SELECT s.product_name, f.category, s.sales, s.profit, s.rows,
       CASE WHEN s.sales > 0 THEN 100.0 * s.profit / s.sales ELSE 0.0 END AS margin_pct, s.avg_predicted_profit,
       CASE WHEN s.profit >= 0 THEN 'positive' ELSE 'negative' END AS profit_sign
FROM sums s JOIN firsts f ON f.product_name IS NOT DISTINCT FROM s.product_name AND f.rn = 1
