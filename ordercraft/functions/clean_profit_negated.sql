-- DuckDB statement stating what the job returns; tables are registered as views.
-- Profit text with accounting parentheses read as a loss.
SELECT profit AS profit_text, CASE WHEN regexp_matches(regexp_replace(profit, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*\(([^()]*)\)[ \t\n\x0B\f\r]*$') THEN -TRY_CAST(NULLIF(regexp_extract(regexp_extract(regexp_replace(profit, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*\(([^()]*)\)[ \t\n\x0B\f\r]*$', 1), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) ELSE TRY_CAST(NULLIF(regexp_extract(regexp_replace(profit, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) END AS profit
FROM raw_order_lines
