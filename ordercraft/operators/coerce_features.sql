-- DuckDB statement stating what the job returns; tables are registered as views.
-- Model inputs parsed to double; quantity keeps its fraction.
SELECT TRY_CAST(NULLIF(regexp_extract(regexp_replace(sales, '[$,]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS sales, TRY_CAST(NULLIF(regexp_extract(quantity, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS quantity, (TRY_CAST(NULLIF(regexp_extract(replace(discount, '%', ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) / 100.0) AS discount, TRY_CAST(NULLIF(regexp_extract(regexp_replace(profit, '[$,()]', '', 'g'), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', 1), '') AS DOUBLE) AS profit
FROM raw_order_lines
