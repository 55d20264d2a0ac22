WITH k AS (
    SELECT coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS sales, coalesce(sum(profit) FILTER (NOT isnan(profit)), 0) AS profit,
        count(*) AS orders, count(DISTINCT customer_id) AS customers
    FROM warehouse_lines
), figures AS (
    SELECT sales, profit, orders, customers, CASE WHEN sales = 0 THEN 0 ELSE profit / sales * 100 END AS margin,
        CASE WHEN orders = 0 THEN 0 ELSE sales / orders END AS mean FROM k
)
SELECT 'Total sales' AS card, CASE WHEN sales < 0 THEN '-' ELSE '' END || format('${:,.2f}', abs(sales)) AS text FROM figures
UNION ALL SELECT 'Total profit', CASE WHEN profit < 0 THEN '-' ELSE '' END || format('${:,.2f}', abs(profit)) FROM figures
UNION ALL SELECT 'Profit margin', format('{:,.1f}%', margin) FROM figures
UNION ALL SELECT 'Orders', format('{:,}', orders) FROM figures
UNION ALL SELECT 'Average order', CASE WHEN mean < 0 THEN '-' ELSE '' END || format('${:,.2f}', abs(mean)) FROM figures
UNION ALL SELECT 'Customers', format('{:,}', customers) FROM figures
