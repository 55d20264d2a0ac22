-- DuckDB statement stating what the job returns; tables are registered as views.
-- Distinct values of the filter columns.
SELECT DISTINCT 'category' AS column_name, category AS value FROM warehouse_lines WHERE category IS NOT NULL
UNION
SELECT DISTINCT 'region' AS column_name, region AS value FROM warehouse_lines WHERE region IS NOT NULL
UNION
SELECT DISTINCT 'segment' AS column_name, segment AS value FROM warehouse_lines WHERE segment IS NOT NULL
UNION
SELECT DISTINCT 'ship_mode' AS column_name, ship_mode AS value FROM warehouse_lines WHERE ship_mode IS NOT NULL
UNION
SELECT DISTINCT 'country_region' AS column_name, country_region AS value FROM warehouse_lines WHERE country_region IS NOT NULL
UNION
SELECT DISTINCT 'sub_category' AS column_name, sub_category AS value FROM warehouse_lines WHERE sub_category IS NOT NULL
