SELECT customer_id, gender, age, occupation, city_category, stay_in_current_city_years,
       marital_status, source_row
FROM cur_customer
