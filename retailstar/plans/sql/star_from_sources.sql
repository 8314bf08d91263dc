-- Sales and the star schema derived from the three raw tables (DuckDB).
-- Current master rows: highest source_row per key.  A sale is a line with a
-- quantity, an exact yyyy-MM-dd date and both ids equal to master keys.
-- Dimension members are numbered by first arrival (earliest ingested_at,
-- ties by natural key); store and supplier names come from the earliest sale.
WITH
cur_customer AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_row DESC) AS rn
        FROM customer_master) WHERE rn = 1),
cur_product AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_row DESC) AS rn
        FROM product_master) WHERE rn = 1),
conformed AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_cast(sale_date AS DATE) END AS sale_day
    FROM transaction_lines),
sales AS (
    SELECT l.order_id, l.customer_id, l.product_id, l.quantity, l.sale_day AS sale_date,
           l.ingested_at,
           c.gender, c.age, c.occupation, c.city_category, c.stay_in_current_city_years,
           c.marital_status,
           p.product_category, p.price, p.store_id, p.supplier_id, p.store_name,
           p.supplier_name,
           CAST(l.quantity * p.price AS DECIMAL(12,2)) AS total_revenue
    FROM conformed l
    JOIN cur_customer c ON l.customer_id = c.customer_id
    JOIN cur_product p ON l.product_id = p.product_id
    WHERE l.sale_day IS NOT NULL AND l.quantity IS NOT NULL),
d_customer AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY first_seen, customer_id) AS customer_sk
    FROM (SELECT customer_id, min(ingested_at) AS first_seen FROM sales GROUP BY 1)),
d_product AS (
    SELECT product_id,
           row_number() OVER (ORDER BY first_seen, product_id) AS product_sk
    FROM (SELECT product_id, min(ingested_at) AS first_seen FROM sales GROUP BY 1)),
d_date AS (
    SELECT sale_date AS date,
           row_number() OVER (ORDER BY first_seen, sale_date) AS date_sk
    FROM (SELECT sale_date, min(ingested_at) AS first_seen FROM sales GROUP BY 1)),
store_first AS (
    SELECT store_id, min(ingested_at) AS first_seen FROM sales GROUP BY 1),
d_store AS (
    SELECT f.store_id,
           row_number() OVER (ORDER BY f.first_seen, f.store_id) AS store_sk,
           (SELECT min(s.store_name) FROM sales s
             WHERE s.store_id = f.store_id AND s.ingested_at = f.first_seen) AS store_name
    FROM store_first f),
supplier_first AS (
    SELECT supplier_id, min(ingested_at) AS first_seen FROM sales GROUP BY 1),
d_supplier AS (
    SELECT f.supplier_id,
           row_number() OVER (ORDER BY f.first_seen, f.supplier_id) AS supplier_sk,
           (SELECT min(s.supplier_name) FROM sales s
             WHERE s.supplier_id = f.supplier_id AND s.ingested_at = f.first_seen) AS supplier_name
    FROM supplier_first f),
f AS (
    SELECT s.order_id, s.customer_id, dc.customer_sk, s.product_id, dp.product_sk,
           s.product_category, s.price, s.quantity, s.total_revenue, s.ingested_at,
           s.sale_date, dd.date_sk,
           CAST(year(s.sale_date) AS INTEGER) AS year,
           CAST(month(s.sale_date) AS INTEGER) AS month,
           CAST(quarter(s.sale_date) AS INTEGER) AS quarter,
           CASE WHEN isodow(s.sale_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           strftime(s.sale_date, '%B') AS month_name,
           s.gender, s.age, s.occupation, s.city_category, s.stay_in_current_city_years,
           s.marital_status,
           s.store_id, ds.store_sk, ds.store_name,
           s.supplier_id, dsu.supplier_sk, dsu.supplier_name
    FROM sales s
    JOIN d_customer dc USING (customer_id)
    JOIN d_product dp USING (product_id)
    JOIN d_date dd ON dd.date = s.sale_date
    JOIN d_store ds USING (store_id)
    JOIN d_supplier dsu USING (supplier_id))
