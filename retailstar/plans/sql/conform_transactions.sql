SELECT order_id, customer_id, product_id, quantity, sale_day AS sale_date, ingested_at,
       CASE WHEN sale_day IS NULL THEN 'malformed_date'
            WHEN quantity IS NULL THEN 'missing_quantity' ELSE 'ok' END AS status
FROM conformed
