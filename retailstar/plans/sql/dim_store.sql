SELECT CAST(store_sk AS BIGINT) AS store_sk, store_id, store_name FROM d_store
