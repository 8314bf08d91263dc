, days AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY source_row DESC) = 1),
changed AS (
    SELECT * FROM days
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR product_category IS DISTINCT FROM lag(product_category) OVER w OR price IS DISTINCT FROM lag(price) OVER w),
versions AS (
    SELECT product_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
           product_category, price FROM changed),
sold AS (
    SELECT l.* FROM conformed l SEMI JOIN cur_customer c ON l.customer_id = c.customer_id
    WHERE l.sale_day IS NOT NULL AND l.quantity IS NOT NULL)
SELECT v.product_id, v.valid_from, v.valid_to, v.product_category, v.price, count(s.sale_day) AS sales,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(s.quantity * v.price), 0) AS DECIMAL(22,2)) AS revenue
FROM versions v LEFT JOIN sold s ON s.product_id = v.product_id AND s.sale_day >= v.valid_from AND s.sale_day <= coalesce(v.valid_to, DATE '9999-12-31')
GROUP BY ALL
