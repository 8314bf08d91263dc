, arrivals AS (
    SELECT CAST(ingested_at AS DATE) AS load_id, count(*) AS lines
    FROM transaction_lines GROUP BY 1),
loaded AS (
    SELECT CAST(ingested_at AS DATE) AS load_id, count(*) AS facts_loaded,
           CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue
    FROM f GROUP BY 1),
firsts AS (
    SELECT CAST(first_seen AS DATE) AS load_id, kind, count(*) AS n FROM (
        SELECT 'c' AS kind, min(ingested_at) AS first_seen FROM sales GROUP BY customer_id
        UNION ALL
        SELECT 'p' AS kind, min(ingested_at) AS first_seen FROM sales GROUP BY product_id)
    GROUP BY 1, 2)
SELECT a.load_id, a.lines, coalesce(l.facts_loaded, 0) AS facts_loaded,
       coalesce(l.revenue, CAST(0 AS DECIMAL(22,2))) AS revenue,
       coalesce(fc.n, 0) AS new_customers, coalesce(fp.n, 0) AS new_products
FROM arrivals a
LEFT JOIN loaded l USING (load_id)
LEFT JOIN firsts fc ON fc.load_id = a.load_id AND fc.kind = 'c'
LEFT JOIN firsts fp ON fp.load_id = a.load_id AND fp.kind = 'p'
