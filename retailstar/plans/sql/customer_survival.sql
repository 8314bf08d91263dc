, spans AS (SELECT min(sale_date) AS f, max(sale_date) AS l FROM sales GROUP BY customer_id),
ended AS (
    SELECT CAST(date_trunc('month', f) AS DATE) AS cohort_month, datediff('month', f, l) AS months,
           (SELECT max(l) FROM spans) - l > 365 AS gone FROM spans),
every AS (SELECT cohort_month, CAST(unnest(range(0, max(months) + 1)) AS INTEGER) AS month_number FROM ended GROUP BY 1),
counted AS (
    SELECT cohort_month, month_number, count(*) FILTER (months >= month_number) AS at_risk,
           count(*) FILTER (months = month_number AND gone) AS lapsed
    FROM every JOIN ended USING (cohort_month) GROUP BY ALL)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY cohort_month ORDER BY month_number) AS survival FROM counted
