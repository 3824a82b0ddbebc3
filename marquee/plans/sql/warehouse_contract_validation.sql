-- needs: dim_date_dense, dim_customer_strict, dim_film_strict, dim_category, dim_actor_strict, dim_store_strict, dim_staff_strict, fact_rental_strict, fact_payment_strict
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, count(*) > count(date_key) AS has_nulls,
       (count(DISTINCT date_key) + CASE WHEN count(*) > count(date_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(date_key) OR NOT ((count(DISTINCT date_key) + CASE WHEN count(*) > count(date_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_date_dense
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, count(*) > count(day_name) AS has_nulls,
       (count(DISTINCT day_name) + CASE WHEN count(*) > count(day_name) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(day_name) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_date_dense
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, count(*) > count(customer_key) AS has_nulls,
       (count(DISTINCT customer_key) + CASE WHEN count(*) > count(customer_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(customer_key) OR NOT ((count(DISTINCT customer_key) + CASE WHEN count(*) > count(customer_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) > count(customer_id) AS has_nulls,
       (count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(customer_id) OR NOT ((count(DISTINCT customer_id) + CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'full_name' AS column_name, count(*) > count(full_name) AS has_nulls,
       (count(DISTINCT full_name) + CASE WHEN count(*) > count(full_name) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(full_name) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'email' AS column_name, count(*) > count(email) AS has_nulls,
       (count(DISTINCT email) + CASE WHEN count(*) > count(email) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(email) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'active_status' AS column_name, count(*) > count(active_status) AS has_nulls,
       (count(DISTINCT active_status) + CASE WHEN count(*) > count(active_status) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE active_status IS NOT NULL AND NOT (active_status IN ('Active', 'Inactive'))) > 0 OR count(*) > count(active_status) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'city' AS column_name, count(*) > count(city) AS has_nulls,
       (count(DISTINCT city) + CASE WHEN count(*) > count(city) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(city) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'country' AS column_name, count(*) > count(country) AS has_nulls,
       (count(DISTINCT country) + CASE WHEN count(*) > count(country) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(country) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_since' AS column_name, count(*) > count(customer_since) AS has_nulls,
       (count(DISTINCT customer_since) + CASE WHEN count(*) > count(customer_since) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(customer_since) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_customer_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'film_key' AS column_name, count(*) > count(film_key) AS has_nulls,
       (count(DISTINCT film_key) + CASE WHEN count(*) > count(film_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(film_key) OR NOT ((count(DISTINCT film_key) + CASE WHEN count(*) > count(film_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'film_id' AS column_name, count(*) > count(film_id) AS has_nulls,
       (count(DISTINCT film_id) + CASE WHEN count(*) > count(film_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(film_id) OR NOT ((count(DISTINCT film_id) + CASE WHEN count(*) > count(film_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'title' AS column_name, count(*) > count(title) AS has_nulls,
       (count(DISTINCT title) + CASE WHEN count(*) > count(title) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(title) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'language' AS column_name, count(*) > count(language) AS has_nulls,
       (count(DISTINCT language) + CASE WHEN count(*) > count(language) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(language) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'rating' AS column_name, count(*) > count(rating) AS has_nulls,
       (count(DISTINCT rating) + CASE WHEN count(*) > count(rating) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'rental_duration_days' AS column_name, count(*) > count(rental_duration_days) AS has_nulls,
       (count(DISTINCT rental_duration_days) + CASE WHEN count(*) > count(rental_duration_days) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE rental_duration_days IS NOT NULL AND NOT (rental_duration_days > 0)) > 0 OR count(*) > count(rental_duration_days) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'rental_rate' AS column_name, count(*) > count(rental_rate) AS has_nulls,
       (count(DISTINCT rental_rate) + CASE WHEN count(*) > count(rental_rate) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE rental_rate IS NOT NULL AND NOT (rental_rate > 0)) > 0 OR count(*) > count(rental_rate) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_film' AS table_name, 'replacement_cost' AS column_name, count(*) > count(replacement_cost) AS has_nulls,
       (count(DISTINCT replacement_cost) + CASE WHEN count(*) > count(replacement_cost) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE replacement_cost IS NOT NULL AND NOT (replacement_cost > 0)) > 0 OR count(*) > count(replacement_cost) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_film_strict
UNION ALL
SELECT 'dim_category' AS table_name, 'category_key' AS column_name, count(*) > count(category_key) AS has_nulls,
       (count(DISTINCT category_key) + CASE WHEN count(*) > count(category_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(category_key) OR NOT ((count(DISTINCT category_key) + CASE WHEN count(*) > count(category_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_category
UNION ALL
SELECT 'dim_category' AS table_name, 'category_id' AS column_name, count(*) > count(category_id) AS has_nulls,
       (count(DISTINCT category_id) + CASE WHEN count(*) > count(category_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(category_id) OR NOT ((count(DISTINCT category_id) + CASE WHEN count(*) > count(category_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_category
UNION ALL
SELECT 'dim_category' AS table_name, 'category_name' AS column_name, count(*) > count(category_name) AS has_nulls,
       (count(DISTINCT category_name) + CASE WHEN count(*) > count(category_name) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(category_name) OR NOT ((count(DISTINCT category_name) + CASE WHEN count(*) > count(category_name) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_category
UNION ALL
SELECT 'dim_actor' AS table_name, 'actor_key' AS column_name, count(*) > count(actor_key) AS has_nulls,
       (count(DISTINCT actor_key) + CASE WHEN count(*) > count(actor_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(actor_key) OR NOT ((count(DISTINCT actor_key) + CASE WHEN count(*) > count(actor_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_actor_strict
UNION ALL
SELECT 'dim_actor' AS table_name, 'actor_id' AS column_name, count(*) > count(actor_id) AS has_nulls,
       (count(DISTINCT actor_id) + CASE WHEN count(*) > count(actor_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(actor_id) OR NOT ((count(DISTINCT actor_id) + CASE WHEN count(*) > count(actor_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_actor_strict
UNION ALL
SELECT 'dim_actor' AS table_name, 'full_name' AS column_name, count(*) > count(full_name) AS has_nulls,
       (count(DISTINCT full_name) + CASE WHEN count(*) > count(full_name) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(full_name) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_actor_strict
UNION ALL
SELECT 'dim_store' AS table_name, 'store_key' AS column_name, count(*) > count(store_key) AS has_nulls,
       (count(DISTINCT store_key) + CASE WHEN count(*) > count(store_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(store_key) OR NOT ((count(DISTINCT store_key) + CASE WHEN count(*) > count(store_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_store_strict
UNION ALL
SELECT 'dim_store' AS table_name, 'store_id' AS column_name, count(*) > count(store_id) AS has_nulls,
       (count(DISTINCT store_id) + CASE WHEN count(*) > count(store_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(store_id) OR NOT ((count(DISTINCT store_id) + CASE WHEN count(*) > count(store_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_store_strict
UNION ALL
SELECT 'dim_store' AS table_name, 'manager_full_name' AS column_name, count(*) > count(manager_full_name) AS has_nulls,
       (count(DISTINCT manager_full_name) + CASE WHEN count(*) > count(manager_full_name) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(manager_full_name) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_store_strict
UNION ALL
SELECT 'dim_store' AS table_name, 'city' AS column_name, count(*) > count(city) AS has_nulls,
       (count(DISTINCT city) + CASE WHEN count(*) > count(city) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(city) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_store_strict
UNION ALL
SELECT 'dim_store' AS table_name, 'country' AS column_name, count(*) > count(country) AS has_nulls,
       (count(DISTINCT country) + CASE WHEN count(*) > count(country) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(country) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_store_strict
UNION ALL
SELECT 'dim_staff' AS table_name, 'staff_key' AS column_name, count(*) > count(staff_key) AS has_nulls,
       (count(DISTINCT staff_key) + CASE WHEN count(*) > count(staff_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(staff_key) OR NOT ((count(DISTINCT staff_key) + CASE WHEN count(*) > count(staff_key) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_staff_strict
UNION ALL
SELECT 'dim_staff' AS table_name, 'staff_id' AS column_name, count(*) > count(staff_id) AS has_nulls,
       (count(DISTINCT staff_id) + CASE WHEN count(*) > count(staff_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(staff_id) OR NOT ((count(DISTINCT staff_id) + CASE WHEN count(*) > count(staff_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_staff_strict
UNION ALL
SELECT 'dim_staff' AS table_name, 'full_name' AS column_name, count(*) > count(full_name) AS has_nulls,
       (count(DISTINCT full_name) + CASE WHEN count(*) > count(full_name) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(full_name) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_staff_strict
UNION ALL
SELECT 'dim_staff' AS table_name, 'email' AS column_name, count(*) > count(email) AS has_nulls,
       (count(DISTINCT email) + CASE WHEN count(*) > count(email) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(email) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_staff_strict
UNION ALL
SELECT 'dim_staff' AS table_name, 'active_status' AS column_name, count(*) > count(active_status) AS has_nulls,
       (count(DISTINCT active_status) + CASE WHEN count(*) > count(active_status) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE active_status IS NOT NULL AND NOT (active_status IN ('Active', 'Inactive'))) > 0 OR count(*) > count(active_status) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_staff_strict
UNION ALL
SELECT 'dim_staff' AS table_name, 'store_id' AS column_name, count(*) > count(store_id) AS has_nulls,
       (count(DISTINCT store_id) + CASE WHEN count(*) > count(store_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(store_id) THEN 'FAIL' ELSE 'PASS' END AS status
FROM dim_staff_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'rental_id' AS column_name, count(*) > count(rental_id) AS has_nulls,
       (count(DISTINCT rental_id) + CASE WHEN count(*) > count(rental_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(rental_id) OR NOT ((count(DISTINCT rental_id) + CASE WHEN count(*) > count(rental_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'date_key_rental' AS column_name, count(*) > count(date_key_rental) AS has_nulls,
       (count(DISTINCT date_key_rental) + CASE WHEN count(*) > count(date_key_rental) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(date_key_rental) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'date_key_return' AS column_name, count(*) > count(date_key_return) AS has_nulls,
       (count(DISTINCT date_key_return) + CASE WHEN count(*) > count(date_key_return) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(date_key_return) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'customer_key' AS column_name, count(*) > count(customer_key) AS has_nulls,
       (count(DISTINCT customer_key) + CASE WHEN count(*) > count(customer_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(customer_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'film_key' AS column_name, count(*) > count(film_key) AS has_nulls,
       (count(DISTINCT film_key) + CASE WHEN count(*) > count(film_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(film_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'store_key' AS column_name, count(*) > count(store_key) AS has_nulls,
       (count(DISTINCT store_key) + CASE WHEN count(*) > count(store_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(store_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'staff_key' AS column_name, count(*) > count(staff_key) AS has_nulls,
       (count(DISTINCT staff_key) + CASE WHEN count(*) > count(staff_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(staff_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'is_late_return' AS column_name, count(*) > count(is_late_return) AS has_nulls,
       (count(DISTINCT is_late_return) + CASE WHEN count(*) > count(is_late_return) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'is_returned' AS column_name, count(*) > count(is_returned) AS has_nulls,
       (count(DISTINCT is_returned) + CASE WHEN count(*) > count(is_returned) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE is_returned IS NOT NULL AND NOT (is_returned IN (0, 1))) > 0 OR count(*) > count(is_returned) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_rental' AS table_name, 'rental_count' AS column_name, count(*) > count(rental_count) AS has_nulls,
       (count(DISTINCT rental_count) + CASE WHEN count(*) > count(rental_count) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE rental_count IS NOT NULL AND NOT (rental_count = 1)) > 0 OR count(*) > count(rental_count) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_rental_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'payment_id' AS column_name, count(*) > count(payment_id) AS has_nulls,
       (count(DISTINCT payment_id) + CASE WHEN count(*) > count(payment_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(payment_id) OR NOT ((count(DISTINCT payment_id) + CASE WHEN count(*) > count(payment_id) THEN 1 ELSE 0 END) = count(*)) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'date_key' AS column_name, count(*) > count(date_key) AS has_nulls,
       (count(DISTINCT date_key) + CASE WHEN count(*) > count(date_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(date_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'customer_key' AS column_name, count(*) > count(customer_key) AS has_nulls,
       (count(DISTINCT customer_key) + CASE WHEN count(*) > count(customer_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(customer_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'staff_key' AS column_name, count(*) > count(staff_key) AS has_nulls,
       (count(DISTINCT staff_key) + CASE WHEN count(*) > count(staff_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(staff_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'store_key' AS column_name, count(*) > count(store_key) AS has_nulls,
       (count(DISTINCT store_key) + CASE WHEN count(*) > count(store_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 OR count(*) > count(store_key) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'rental_id' AS column_name, count(*) > count(rental_id) AS has_nulls,
       (count(DISTINCT rental_id) + CASE WHEN count(*) > count(rental_id) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'film_key' AS column_name, count(*) > count(film_key) AS has_nulls,
       (count(DISTINCT film_key) + CASE WHEN count(*) > count(film_key) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN 0 > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'payment_amount' AS column_name, count(*) > count(payment_amount) AS has_nulls,
       (count(DISTINCT payment_amount) + CASE WHEN count(*) > count(payment_amount) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE payment_amount IS NOT NULL AND NOT (payment_amount >= 0)) > 0 OR count(*) > count(payment_amount) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
UNION ALL
SELECT 'fact_payment' AS table_name, 'payment_count' AS column_name, count(*) > count(payment_count) AS has_nulls,
       (count(DISTINCT payment_count) + CASE WHEN count(*) > count(payment_count) THEN 1 ELSE 0 END) = count(*) AS is_unique,
       CASE WHEN count(*) FILTER (WHERE payment_count IS NOT NULL AND NOT (payment_count = 1)) > 0 OR count(*) > count(payment_count) THEN 'FAIL' ELSE 'PASS' END AS status
FROM fact_payment_strict
