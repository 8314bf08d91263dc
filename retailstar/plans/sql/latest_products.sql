SELECT product_id, product_category, price, store_id, supplier_id, store_name, supplier_name,
       source_row
FROM cur_product
