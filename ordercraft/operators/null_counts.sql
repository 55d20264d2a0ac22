-- DuckDB statement stating what the job returns; tables are registered as views.
-- Missing sales and profit among accepted rows.
SELECT CAST(count(*) FILTER (WHERE CASE WHEN isnan(sales) THEN NULL ELSE sales END IS NULL) AS BIGINT) AS sales_nulls,
       CAST(count(*) FILTER (WHERE CASE WHEN isnan(profit) THEN NULL ELSE profit END IS NULL) AS BIGINT) AS profit_nulls
FROM warehouse_lines
