-- DuckDB statement stating what the job returns; tables are registered as views.
-- Min, max and mean of present sales.
SELECT min(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS min_sales, max(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS max_sales, CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE) / count(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS avg_sales
FROM warehouse_lines
