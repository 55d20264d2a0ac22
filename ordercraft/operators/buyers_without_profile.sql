-- DuckDB statement stating what the job returns; tables are registered as views.
-- Buying customers with no profile row.
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchases, coalesce(CAST(sum(TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_revenue
FROM warehouse_lines
WHERE customer_id NOT IN (SELECT customer_id FROM customer_profiles)
GROUP BY customer_id
