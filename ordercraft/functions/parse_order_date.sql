-- DuckDB statement stating what the job returns; tables are registered as views.
-- Order dates written M/d/yyyy.
SELECT order_date AS order_date_text, CASE WHEN regexp_matches(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) AS DATE) END AS order_date
FROM raw_order_lines
