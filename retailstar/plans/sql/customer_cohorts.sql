, monthly AS (
    SELECT customer_id, year * 12 + month - 1 AS m, sum(total_revenue) AS revenue
    FROM f GROUP BY ALL),
firsts AS (SELECT customer_id, min(m) AS cohort FROM monthly GROUP BY ALL)
SELECT make_date(CAST(cohort // 12 AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(m - cohort AS INTEGER) AS months_since_first,
       count(*) AS active_customers,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM monthly JOIN firsts USING (customer_id)
GROUP BY ALL
