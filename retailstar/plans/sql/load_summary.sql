SELECT (SELECT count(*) FROM d_customer) AS customers,
       (SELECT count(*) FROM d_product) AS products,
       (SELECT count(*) FROM d_date) AS dates,
       (SELECT count(*) FROM d_store) AS stores,
       (SELECT count(*) FROM d_supplier) AS suppliers,
       (SELECT count(*) FROM f) AS facts,
       (SELECT CAST(sum(total_revenue) AS DECIMAL(22,2)) FROM f) AS total_revenue,
       (SELECT CAST(sum(total_revenue) AS DOUBLE) / nullif(count(*), 0) FROM f) AS avg_line_revenue
