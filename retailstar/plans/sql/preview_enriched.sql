SELECT order_id, customer_id, product_id, gender, age, product_category, price, quantity,
       total_revenue, store_name
FROM sales
ORDER BY ingested_at, order_id, product_id, quantity
LIMIT 5
