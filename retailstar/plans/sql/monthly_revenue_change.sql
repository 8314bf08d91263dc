, monthly AS (
    SELECT store_name, supplier_name, year, month,
           CAST(sum(total_revenue) AS DECIMAL(22,2)) AS monthly_revenue
    FROM f GROUP BY ALL),
lagged AS (
    SELECT *, lag(monthly_revenue) OVER (PARTITION BY store_name, supplier_name
                                         ORDER BY year, month) AS previous_month_revenue
    FROM monthly)
SELECT store_name, supplier_name, year, month, monthly_revenue, previous_month_revenue,
       CAST(abs(monthly_revenue - previous_month_revenue) AS DECIMAL(23,2)) AS revenue_change
FROM lagged
