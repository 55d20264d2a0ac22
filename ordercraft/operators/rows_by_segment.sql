-- DuckDB statement stating what the job returns; tables are registered as views.
-- Rows per segment.
SELECT segment, CAST(count(*) AS BIGINT) AS rows
FROM warehouse_lines
GROUP BY segment
