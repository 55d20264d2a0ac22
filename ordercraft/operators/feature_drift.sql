-- DuckDB statement stating what the job returns; tables are registered as views.
-- Largest gap between two cumulative shares, taken at every value of either side.
WITH first_sent AS (
  SELECT * FROM feed_rows f
  WHERE arrived_at = (SELECT min(arrived_at) FROM feed_rows g WHERE g.feed_file = f.feed_file)
),
parsed AS (
  SELECT strftime(arrived_at, '%Y-%m') AS month, order_id, customer_id, product_id, segment,
    CASE WHEN regexp_matches(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) AS DATE) END AS order_date,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(sales, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS sales,
    CASE WHEN trunc(TRY_CAST(NULLIF(regexp_extract(quantity, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(NULLIF(regexp_extract(quantity, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE)) AS INTEGER) END AS quantity,
    (TRY_CAST(NULLIF(regexp_extract(replace(discount, '%', ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) / 100.0) AS discount,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(profit, '[$,()]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS profit
  FROM first_sent
),
accepted AS (
  SELECT month, sales, CAST(quantity AS DOUBLE) AS quantity, discount, profit FROM parsed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    AND (segment IS NULL OR segment IN ('Consumer', 'Corporate', 'Home Office'))
),
arrived AS (
  SELECT month, feature, value
  FROM accepted UNPIVOT INCLUDE NULLS (value FOR feature IN (sales, quantity, discount, profit))
),
learned AS (
  SELECT feature, value
  FROM (SELECT sales, CAST(quantity AS DOUBLE) AS quantity, discount, profit FROM warehouse_lines)
  UNPIVOT (value FOR feature IN (sales, quantity, discount, profit))
),
both_sides AS (
  SELECT feature, month, value, 0 AS w, CAST(value IS NOT NULL AS INTEGER) AS f FROM arrived
  UNION ALL
  SELECT feature, month, value, 1, 0 FROM learned, (SELECT DISTINCT month FROM accepted) WHERE NOT isnan(value)
),
shares AS (
  SELECT feature, month,
    sum(w) OVER (PARTITION BY feature, month) AS w_all, sum(f) OVER (PARTITION BY feature, month) AS f_all,
    sum(w) OVER (PARTITION BY feature, month ORDER BY value NULLS FIRST) AS w_here,
    sum(f) OVER (PARTITION BY feature, month ORDER BY value NULLS FIRST) AS f_here
  FROM both_sides
)
SELECT feature, month, CAST(max(w_all) AS BIGINT) AS warehouse_values, CAST(max(f_all) AS BIGINT) AS feed_values,
  max(abs(w_here / nullif(w_all, 0) - f_here / nullif(f_all, 0))) AS distance
FROM shares GROUP BY feature, month
