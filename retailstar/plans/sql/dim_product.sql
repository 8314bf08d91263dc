SELECT CAST(d.product_sk AS BIGINT) AS product_sk, p.product_id, p.product_category, p.price
FROM d_product d JOIN cur_product p USING (product_id)
