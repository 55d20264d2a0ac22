-- DuckDB statement stating what the job returns; tables are registered as views.
-- Sales per order month.
SELECT strftime(order_date, '%Y-%m') AS month, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS sales
FROM warehouse_lines
GROUP BY 1
