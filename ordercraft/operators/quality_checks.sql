-- DuckDB statement stating what the job returns; tables are registered as views.
-- Seven computed quality checks.
WITH c AS (
  SELECT
    CAST(count(*) AS BIGINT) AS c0,
    CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS c1,
    CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS c2,
    CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS c3,
    CAST(count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('Consumer', 'Corporate', 'Home Office')) AS BIGINT) AS c4,
    CAST(count(*) FILTER (WHERE CASE WHEN isnan(sales) THEN NULL ELSE sales END IS NULL) AS BIGINT) AS c5,
    CAST(count(*) FILTER (WHERE CASE WHEN isnan(profit) THEN NULL ELSE profit END IS NULL) AS BIGINT) AS c6
  FROM warehouse_lines
)
SELECT 'Row count' AS "check", 'critical' AS severity, c0 AS observed, CASE WHEN c0 > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
UNION ALL SELECT 'Order ID not null', 'critical', c1, CASE WHEN c1 = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'Customer ID not null', 'critical', c2, CASE WHEN c2 = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'Product ID not null', 'critical', c3, CASE WHEN c3 = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'Segment values valid', 'critical', c4, CASE WHEN c4 = 0 THEN 'PASS' ELSE 'FAIL' END FROM c
UNION ALL SELECT 'Sales nulls', 'warning', c5, CASE WHEN c5 = 0 THEN 'PASS' ELSE 'WARN' END FROM c
UNION ALL SELECT 'Profit nulls', 'warning', c6, CASE WHEN c6 = 0 THEN 'PASS' ELSE 'WARN' END FROM c
