-- DuckDB statement stating what the job returns; tables are registered as views.
-- Profit text to double after deleting $, commas and parentheses.
SELECT profit AS profit_text, TRY_CAST(NULLIF(regexp_extract(regexp_replace(profit, '[$,()]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS profit
FROM raw_order_lines
