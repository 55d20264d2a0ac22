WITH lines AS (
    SELECT row_number() OVER () AS line, * FROM warehouse_lines
), profiles AS (
    SELECT line, p.newsletter, p.voucher, row_number() OVER (
        PARTITION BY line ORDER BY updated_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST,
        p.newsletter DESC NULLS LAST, p.voucher DESC NULLS LAST
    ) AS place
    FROM lines JOIN customer_profiles p USING (customer_id)
    WHERE CAST(updated_at AS DATE) <= order_date
)
SELECT p.line IS NOT NULL AS has_profile, newsletter, voucher,
    count(DISTINCT customer_id) AS customers, count(*) AS order_lines,
    coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS total_sales,
    coalesce(sum(profit) FILTER (NOT isnan(profit)), 0) AS total_profit,
    coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) / count(DISTINCT customer_id) AS sales_per_customer
FROM lines LEFT JOIN (SELECT * FROM profiles WHERE place = 1) p USING (line)
GROUP BY ALL
