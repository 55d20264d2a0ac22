-- DuckDB statement stating what the job returns; tables are registered as views.
-- Rejected feed rows read again with ISO dates and discounts as fractions.
WITH parsed AS (
  SELECT
    feed_file,
    arrived_at,
    TRY_CAST(NULLIF(regexp_extract(row_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1), '') AS BIGINT) AS row_id,
    order_id,
    CASE WHEN regexp_matches(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) AS DATE) END AS first_order_date,
    CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(order_date AS DATE) END AS iso_order_date,
    coalesce(CASE WHEN regexp_matches(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) IS NOT NULL THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) AS INTEGER) + CASE WHEN CAST(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) AS INTEGER) < 50 THEN 2000 ELSE 1900 END, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))), CAST(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 1) AS INTEGER)) AS DATE) END, CASE WHEN regexp_matches(ship_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ship_date AS DATE) END) AS ship_date,
    ship_mode,
    customer_id,
    customer_name,
    segment,
    country_region,
    city,
    state,
    postal_code,
    region,
    product_id,
    category,
    sub_category,
    product_name,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(sales, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS sales,
    CASE WHEN trunc(TRY_CAST(NULLIF(regexp_extract(quantity, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(NULLIF(regexp_extract(quantity, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE)) AS INTEGER) END AS quantity,
    (TRY_CAST(NULLIF(regexp_extract(replace(discount, '%', ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) / 100.0) AS percent_discount,
    TRY_CAST(NULLIF(regexp_extract(discount, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS plain_discount,
    TRY_CAST(NULLIF(regexp_extract(regexp_replace(profit, '[$,()]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS profit
  FROM (SELECT f.* FROM feed_rows f JOIN (SELECT feed_file, min(arrived_at) AS first_at FROM feed_rows GROUP BY feed_file) d ON d.feed_file = f.feed_file AND d.first_at = f.arrived_at) counted
),
validated AS (
  SELECT *, concat_ws(' | ',
      CASE WHEN order_id IS NULL THEN 'Missing Order ID' END,
      CASE WHEN customer_id IS NULL THEN 'Missing Customer ID' END,
      CASE WHEN first_order_date IS NULL THEN 'Missing Order Date' END,
      CASE WHEN product_id IS NULL THEN 'Missing Product ID' END,
      CASE WHEN segment IS NOT NULL AND segment NOT IN ('Consumer', 'Corporate', 'Home Office')
           THEN 'Invalid Segment: ' || segment END) AS first_reasons,
    concat_ws(' | ',
      CASE WHEN order_id IS NULL THEN 'Missing Order ID' END,
      CASE WHEN customer_id IS NULL THEN 'Missing Customer ID' END,
      CASE WHEN coalesce(first_order_date, iso_order_date) IS NULL THEN 'Missing Order Date' END,
      CASE WHEN product_id IS NULL THEN 'Missing Product ID' END,
      CASE WHEN segment IS NOT NULL AND segment NOT IN ('Consumer', 'Corporate', 'Home Office')
           THEN 'Invalid Segment: ' || segment END) AS rejection_reasons
  FROM parsed
)
SELECT feed_file, arrived_at, row_id, order_id, coalesce(first_order_date, iso_order_date) AS order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, CASE WHEN plain_discount BETWEEN 0 AND 1 THEN plain_discount ELSE percent_discount END AS discount, profit,
       rejection_reasons, rejection_reasons = '' AS recovered
FROM validated WHERE first_reasons <> ''
