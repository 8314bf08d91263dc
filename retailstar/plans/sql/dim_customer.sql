SELECT CAST(d.customer_sk AS BIGINT) AS customer_sk, c.customer_id, c.gender, c.age,
       c.occupation, c.city_category, c.stay_in_current_city_years, c.marital_status
FROM d_customer d JOIN cur_customer c USING (customer_id)
