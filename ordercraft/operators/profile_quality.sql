-- DuckDB statement stating what the job returns; tables are registered as views.
-- One-row quality report of customer profiles (plausible ages 16 to 110).
WITH per_customer AS (
  SELECT customer_id, count(*) AS n FROM customer_profiles GROUP BY customer_id
)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM customer_profiles) AS profile_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM per_customer) AS distinct_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM per_customer WHERE n > 1) AS customers_with_repeats,
  (SELECT CAST(count(*) AS BIGINT) FROM customer_profiles WHERE gender IS NULL) AS gender_nulls,
  (SELECT CAST(count(DISTINCT gender) AS BIGINT) FROM customer_profiles) AS gender_spellings,
  (SELECT CAST(count(*) AS BIGINT) FROM customer_profiles WHERE age IS NULL) AS age_nulls,
  (SELECT CAST(count(*) AS BIGINT) FROM customer_profiles WHERE age < 16 OR age > 110) AS implausible_ages,
  (SELECT CAST(count(*) AS BIGINT) FROM customer_profiles WHERE newsletter IS NULL) AS newsletter_nulls,
  (SELECT CAST(count(*) AS BIGINT) FROM customer_profiles WHERE voucher IS NULL) AS voucher_nulls,
  (SELECT CAST(count(*) AS BIGINT) FROM per_customer p
     WHERE NOT EXISTS (SELECT 1 FROM warehouse_lines w WHERE w.customer_id = p.customer_id)) AS profiles_without_purchases
