-- DuckDB statement stating what the job returns; tables are registered as views.
-- Rows per segment and their percentage.
SELECT segment, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM warehouse_lines) AS pct
FROM warehouse_lines
GROUP BY segment
