-- DuckDB statement stating what the job returns; tables are registered as views.
-- Complete rows with the fitted profit.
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
)
SELECT c.row_id, c.order_id, c.order_date, c.ship_date, c.ship_mode, c.customer_id, c.customer_name, c.segment, c.country_region, c.city, c.state, c.postal_code, c.region, c.product_id, c.category, c.sub_category, c.product_name, c.sales, c.quantity, c.discount, c.profit,
       f.b0 + f.b1 * c.sales + f.b2 * c.quantity + f.b3 * c.discount AS predicted_profit
FROM complete c CROSS JOIN fit f
