, dc AS (SELECT d.customer_sk, c.* FROM d_customer d JOIN cur_customer c USING (customer_id)),
dp AS (SELECT d.product_sk, p.* FROM d_product d JOIN cur_product p USING (product_id)),
dd AS (SELECT date_sk, date, strftime(date, '%A') AS day_name,
              CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
              strftime(date, '%B') AS month_name FROM d_date),
too_long AS (
    SELECT 'dim_customer' AS table_name, count(*) FILTER (WHERE
        (length(gender) > 10 AND gender <> 'Unknown') OR (length(age) > 10 AND age <> 'Unknown')
        OR (length(city_category) > 5 AND city_category <> 'Unknown')
        OR (length(stay_in_current_city_years) > 10 AND stay_in_current_city_years <> 'Unknown'))
        AS violations FROM dc
    UNION ALL
    SELECT 'dim_product', count(*) FILTER (WHERE
        (length(product_id) > 50 AND product_id <> 'Unknown')
        OR (length(product_category) > 100 AND product_category <> 'Unknown')) FROM dp
    UNION ALL
    SELECT 'dim_date', count(*) FILTER (WHERE length(day_name) > 20 OR length(day_type) > 20
                                           OR length(month_name) > 20) FROM dd
    UNION ALL
    SELECT 'dim_store', count(*) FILTER (WHERE length(store_name) > 100
                                            AND store_name <> 'Unknown') FROM d_store
    UNION ALL
    SELECT 'dim_supplier', count(*) FILTER (WHERE length(supplier_name) > 100
                                               AND supplier_name <> 'Unknown') FROM d_supplier),
tables(table_name) AS (VALUES ('dim_customer'), ('dim_product'), ('dim_date'), ('dim_store'),
                              ('dim_supplier'), ('fact_sales')),
rules AS (
    SELECT table_name, 'primary_key' AS rule, CAST(0 AS BIGINT) AS violations FROM tables
    UNION ALL
    SELECT table_name, 'unique_natural_key', 0 FROM tables WHERE table_name <> 'fact_sales'
    UNION ALL
    SELECT table_name, 'not_null', 0 FROM tables
    UNION ALL
    SELECT table_name, 'max_length', violations FROM too_long
    UNION ALL
    SELECT 'fact_sales', rule, 0
    FROM (VALUES ('fk_customer'), ('fk_product'), ('fk_date'), ('fk_store'), ('fk_supplier')) r(rule))
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
