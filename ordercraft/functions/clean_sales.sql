-- DuckDB statement stating what the job returns; tables are registered as views.
-- Sales text to double after deleting $ and commas.
SELECT sales AS sales_text, TRY_CAST(NULLIF(regexp_extract(regexp_replace(sales, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS sales
FROM raw_order_lines
