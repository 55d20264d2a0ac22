-- DuckDB statement stating what the job returns; tables are registered as views.
-- Per first delivery: rows, dated rows, rows over 7 days late, largest gap.
WITH counted AS (SELECT f.* FROM feed_rows f JOIN (SELECT feed_file, min(arrived_at) AS first_at FROM feed_rows GROUP BY feed_file) d ON d.feed_file = f.feed_file AND d.first_at = f.arrived_at),
dated AS (
  SELECT feed_file, arrived_at, coalesce(CASE WHEN regexp_matches(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) AS DATE) END, CASE WHEN regexp_matches(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 1) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 2) AS INTEGER), CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 3) AS INTEGER)) AS DATE) END) AS order_day,
         CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS arrival_day
  FROM counted
)
SELECT feed_file, arrived_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(order_day) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE arrival_day - (order_day - DATE '1970-01-01') > 7) AS BIGINT) AS late_rows,
       max(arrival_day - (order_day - DATE '1970-01-01')) AS max_days_late
FROM dated
GROUP BY feed_file, arrived_at
