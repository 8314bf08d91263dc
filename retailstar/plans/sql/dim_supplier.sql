SELECT CAST(supplier_sk AS BIGINT) AS supplier_sk, supplier_id, supplier_name FROM d_supplier
