-- DuckDB statement stating what the job returns; tables are registered as views.
-- Discount text without % divided by 100.
SELECT discount AS discount_text, (TRY_CAST(NULLIF(regexp_extract(replace(discount, '%', ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) / 100.0) AS discount
FROM raw_order_lines
