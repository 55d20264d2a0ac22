-- DuckDB statement stating what the job returns; tables are registered as views.
-- Active customers and sales per month since the first order, by month of the first order.
WITH lines AS (
  SELECT customer_id, date_trunc('month', order_date) AS month,
         TRY_CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(38, 10)) AS sales
  FROM warehouse_lines
),
firsts AS (SELECT customer_id, min(month) AS cohort FROM lines GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(CAST(sum(sales) AS DOUBLE), 0.0) AS sales
FROM lines JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
