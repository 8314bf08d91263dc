SELECT CAST(row_number() OVER (ORDER BY ingested_at, order_id, product_id, quantity,
                                        customer_id, sale_date) AS BIGINT) AS sales_sk,
       order_id, CAST(customer_sk AS BIGINT) AS customer_sk,
       CAST(product_sk AS BIGINT) AS product_sk, CAST(date_sk AS BIGINT) AS date_sk,
       CAST(store_sk AS BIGINT) AS store_sk, CAST(supplier_sk AS BIGINT) AS supplier_sk,
       quantity, total_revenue, year
FROM f
