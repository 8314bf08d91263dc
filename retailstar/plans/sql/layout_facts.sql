SELECT year, count(*) AS facts, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue
FROM f GROUP BY year
