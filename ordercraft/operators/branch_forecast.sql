-- DuckDB statement stating what the job returns; tables are registered as views.
-- Least-squares line through each state's monthly totals, read at the running month.
WITH lines AS (
  SELECT state, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
         CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit
  FROM warehouse_lines
),
totals AS (SELECT state, month, sum(sales) AS sales, sum(profit) AS profit FROM lines GROUP BY state, month),
latest AS (SELECT max(month) AS running FROM lines),
series AS (
  SELECT state, running, started, unnest(range(date_diff('month', started, running))) AS x
  FROM (SELECT state, min(month) AS started FROM lines GROUP BY state), latest
),
filled AS (
  SELECT s.state, running, x, coalesce(t.sales, 0.0) AS sales, coalesce(t.profit, 0.0) AS profit
  FROM series s LEFT JOIN totals t
    ON t.state IS NOT DISTINCT FROM s.state AND t.month = CAST(started + to_months(CAST(x AS INTEGER)) AS DATE)
)
SELECT state, strftime(running, '%Y-%m') AS forecast_month, CAST(count(*) AS INTEGER) AS months,
       round(CASE WHEN count(*) = 1 THEN sum(sales) ELSE regr_intercept(sales, x) + regr_slope(sales, x) * count(*) END, 6) AS predicted_sales,
       round(CASE WHEN count(*) = 1 THEN sum(profit) ELSE regr_intercept(profit, x) + regr_slope(profit, x) * count(*) END, 6) AS predicted_profit
FROM filled
GROUP BY state, running
