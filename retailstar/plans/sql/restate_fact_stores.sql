SELECT CAST(year(sale_date) AS INTEGER) AS year, s.store_id AS listed_store_id, coalesce(r.store_id, s.store_id) AS selling_store_id,
       count(*) AS sales, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS revenue
FROM sales s LEFT JOIN receipts r ON s.order_id = r.order_id GROUP BY ALL
