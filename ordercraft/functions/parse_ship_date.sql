-- DuckDB statement stating what the job returns; tables are registered as views.
-- Ship dates written d-MMM-yy with the 1950-2049 century window.
SELECT ship_date AS ship_date_text, CASE WHEN regexp_matches(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))) IS NOT NULL THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) AS INTEGER) + CASE WHEN CAST(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 3) AS INTEGER) < 50 THEN 2000 ELSE 1900 END, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 2))), CAST(regexp_extract(ship_date, '^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$', 1) AS INTEGER)) AS DATE) END AS ship_date
FROM raw_order_lines
