-- needs: dim_date_dense, dim_customer_strict, dim_film_strict, dim_category, dim_actor_strict, dim_store_strict, dim_staff_strict, bridge_film_category, bridge_film_actor, fact_rental_strict, fact_payment_strict
SELECT 'dim_date' AS table_name, 'pk_dim_date' AS constraint_name, 'date_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_date_dense WHERE date_key IS NULL
UNION ALL
SELECT 'dim_date' AS table_name, 'pk_dim_date' AS constraint_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY date_key) AS n FROM dim_date_dense WHERE date_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'nn_dim_date_day_name' AS constraint_name, 'day_name' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_date_dense WHERE day_name IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'pk_dim_customer' AS constraint_name, 'customer_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE customer_key IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'pk_dim_customer' AS constraint_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY customer_key) AS n FROM dim_customer_strict WHERE customer_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'uq_dim_customer_customer_id' AS constraint_name, 'customer_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE customer_id IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'uq_dim_customer_customer_id' AS constraint_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM dim_customer_strict WHERE customer_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'nn_dim_customer_full_name' AS constraint_name, 'full_name' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE full_name IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'nn_dim_customer_email' AS constraint_name, 'email' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE email IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'nn_dim_customer_active_status' AS constraint_name, 'active_status' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE active_status IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'nn_dim_customer_city' AS constraint_name, 'city' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE city IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'nn_dim_customer_country' AS constraint_name, 'country' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE country IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'nn_dim_customer_customer_since' AS constraint_name, 'customer_since' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_customer_strict WHERE customer_since IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'pk_dim_film' AS constraint_name, 'film_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE film_key IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'pk_dim_film' AS constraint_name, 'film_key' AS column_name, CAST(film_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY film_key) AS n FROM dim_film_strict WHERE film_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_film' AS table_name, 'uq_dim_film_film_id' AS constraint_name, 'film_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE film_id IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'uq_dim_film_film_id' AS constraint_name, 'film_id' AS column_name, CAST(film_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY film_id) AS n FROM dim_film_strict WHERE film_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_film' AS table_name, 'nn_dim_film_title' AS constraint_name, 'title' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE title IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'nn_dim_film_language' AS constraint_name, 'language' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE language IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'nn_dim_film_rental_duration_days' AS constraint_name, 'rental_duration_days' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE rental_duration_days IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'nn_dim_film_rental_rate' AS constraint_name, 'rental_rate' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE rental_rate IS NULL
UNION ALL
SELECT 'dim_film' AS table_name, 'nn_dim_film_replacement_cost' AS constraint_name, 'replacement_cost' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_film_strict WHERE replacement_cost IS NULL
UNION ALL
SELECT 'dim_category' AS table_name, 'pk_dim_category' AS constraint_name, 'category_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_category WHERE category_key IS NULL
UNION ALL
SELECT 'dim_category' AS table_name, 'pk_dim_category' AS constraint_name, 'category_key' AS column_name, CAST(category_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY category_key) AS n FROM dim_category WHERE category_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_category' AS table_name, 'uq_dim_category_category_id' AS constraint_name, 'category_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_category WHERE category_id IS NULL
UNION ALL
SELECT 'dim_category' AS table_name, 'uq_dim_category_category_id' AS constraint_name, 'category_id' AS column_name, CAST(category_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY category_id) AS n FROM dim_category WHERE category_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_category' AS table_name, 'nn_dim_category_category_name' AS constraint_name, 'category_name' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_category WHERE category_name IS NULL
UNION ALL
SELECT 'dim_actor' AS table_name, 'pk_dim_actor' AS constraint_name, 'actor_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_actor_strict WHERE actor_key IS NULL
UNION ALL
SELECT 'dim_actor' AS table_name, 'pk_dim_actor' AS constraint_name, 'actor_key' AS column_name, CAST(actor_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY actor_key) AS n FROM dim_actor_strict WHERE actor_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_actor' AS table_name, 'uq_dim_actor_actor_id' AS constraint_name, 'actor_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_actor_strict WHERE actor_id IS NULL
UNION ALL
SELECT 'dim_actor' AS table_name, 'uq_dim_actor_actor_id' AS constraint_name, 'actor_id' AS column_name, CAST(actor_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY actor_id) AS n FROM dim_actor_strict WHERE actor_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_actor' AS table_name, 'nn_dim_actor_full_name' AS constraint_name, 'full_name' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_actor_strict WHERE full_name IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'pk_dim_store' AS constraint_name, 'store_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_store_strict WHERE store_key IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'pk_dim_store' AS constraint_name, 'store_key' AS column_name, CAST(store_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY store_key) AS n FROM dim_store_strict WHERE store_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'uq_dim_store_store_id' AS constraint_name, 'store_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_store_strict WHERE store_id IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'uq_dim_store_store_id' AS constraint_name, 'store_id' AS column_name, CAST(store_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY store_id) AS n FROM dim_store_strict WHERE store_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'nn_dim_store_manager_full_name' AS constraint_name, 'manager_full_name' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_store_strict WHERE manager_full_name IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'nn_dim_store_city' AS constraint_name, 'city' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_store_strict WHERE city IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'nn_dim_store_country' AS constraint_name, 'country' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_store_strict WHERE country IS NULL
UNION ALL
SELECT 'dim_staff' AS table_name, 'pk_dim_staff' AS constraint_name, 'staff_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_staff_strict WHERE staff_key IS NULL
UNION ALL
SELECT 'dim_staff' AS table_name, 'pk_dim_staff' AS constraint_name, 'staff_key' AS column_name, CAST(staff_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY staff_key) AS n FROM dim_staff_strict WHERE staff_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_staff' AS table_name, 'uq_dim_staff_staff_id' AS constraint_name, 'staff_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_staff_strict WHERE staff_id IS NULL
UNION ALL
SELECT 'dim_staff' AS table_name, 'uq_dim_staff_staff_id' AS constraint_name, 'staff_id' AS column_name, CAST(staff_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY staff_id) AS n FROM dim_staff_strict WHERE staff_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'dim_staff' AS table_name, 'nn_dim_staff_full_name' AS constraint_name, 'full_name' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_staff_strict WHERE full_name IS NULL
UNION ALL
SELECT 'dim_staff' AS table_name, 'nn_dim_staff_email' AS constraint_name, 'email' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_staff_strict WHERE email IS NULL
UNION ALL
SELECT 'dim_staff' AS table_name, 'nn_dim_staff_active_status' AS constraint_name, 'active_status' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_staff_strict WHERE active_status IS NULL
UNION ALL
SELECT 'dim_staff' AS table_name, 'nn_dim_staff_store_id' AS constraint_name, 'store_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM dim_staff_strict WHERE store_id IS NULL
UNION ALL
SELECT 'bridge_film_category' AS table_name, 'pk_bridge_film_category' AS constraint_name, 'film_key, category_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM bridge_film_category WHERE film_key IS NULL OR category_key IS NULL
UNION ALL
SELECT 'bridge_film_category' AS table_name, 'pk_bridge_film_category' AS constraint_name, 'film_key, category_key' AS column_name, CAST(film_key AS VARCHAR) || ', ' || CAST(category_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY film_key, category_key) AS n FROM bridge_film_category WHERE film_key IS NOT NULL AND category_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'bridge_film_actor' AS table_name, 'pk_bridge_film_actor' AS constraint_name, 'film_key, actor_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM bridge_film_actor WHERE film_key IS NULL OR actor_key IS NULL
UNION ALL
SELECT 'bridge_film_actor' AS table_name, 'pk_bridge_film_actor' AS constraint_name, 'film_key, actor_key' AS column_name, CAST(film_key AS VARCHAR) || ', ' || CAST(actor_key AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY film_key, actor_key) AS n FROM bridge_film_actor WHERE film_key IS NOT NULL AND actor_key IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'fact_rental' AS table_name, 'pk_fact_rental' AS constraint_name, 'rental_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE rental_id IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'pk_fact_rental' AS constraint_name, 'rental_id' AS column_name, CAST(rental_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY rental_id) AS n FROM fact_rental_strict WHERE rental_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_date_key_rental' AS constraint_name, 'date_key_rental' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE date_key_rental IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_date_key_return' AS constraint_name, 'date_key_return' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE date_key_return IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_customer_key' AS constraint_name, 'customer_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE customer_key IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_film_key' AS constraint_name, 'film_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE film_key IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_store_key' AS constraint_name, 'store_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE store_key IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_staff_key' AS constraint_name, 'staff_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE staff_key IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_is_returned' AS constraint_name, 'is_returned' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE is_returned IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'nn_fact_rental_rental_count' AS constraint_name, 'rental_count' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE rental_count IS NULL
UNION ALL
SELECT 'fact_rental' AS table_name, 'ck_fact_rental_rental_count' AS constraint_name, 'rental_count' AS column_name, CAST(rental_count AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE rental_count IS NULL OR rental_count <> 1
UNION ALL
SELECT 'fact_payment' AS table_name, 'pk_fact_payment' AS constraint_name, 'payment_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE payment_id IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'pk_fact_payment' AS constraint_name, 'payment_id' AS column_name, CAST(payment_id AS VARCHAR) AS bad_value
FROM (SELECT *, count(*) OVER (PARTITION BY payment_id) AS n FROM fact_payment_strict WHERE payment_id IS NOT NULL) t WHERE n > 1
UNION ALL
SELECT 'fact_payment' AS table_name, 'nn_fact_payment_date_key' AS constraint_name, 'date_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE date_key IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'nn_fact_payment_customer_key' AS constraint_name, 'customer_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE customer_key IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'nn_fact_payment_staff_key' AS constraint_name, 'staff_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE staff_key IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'nn_fact_payment_store_key' AS constraint_name, 'store_key' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE store_key IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'nn_fact_payment_payment_amount' AS constraint_name, 'payment_amount' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE payment_amount IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'nn_fact_payment_payment_count' AS constraint_name, 'payment_count' AS column_name, CAST(NULL AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE payment_count IS NULL
UNION ALL
SELECT 'fact_payment' AS table_name, 'ck_fact_payment_payment_count' AS constraint_name, 'payment_count' AS column_name, CAST(payment_count AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE payment_count IS NULL OR payment_count <> 1
UNION ALL
SELECT 'bridge_film_category' AS table_name, 'fk_bridge_film_category_film' AS constraint_name, 'film_key' AS column_name, CAST(film_key AS VARCHAR) AS bad_value
FROM bridge_film_category WHERE (film_key IS NULL OR film_key NOT IN (SELECT film_key FROM dim_film_strict WHERE film_key IS NOT NULL))
UNION ALL
SELECT 'bridge_film_category' AS table_name, 'fk_bridge_film_category_category' AS constraint_name, 'category_key' AS column_name, CAST(category_key AS VARCHAR) AS bad_value
FROM bridge_film_category WHERE (category_key IS NULL OR category_key NOT IN (SELECT category_key FROM dim_category WHERE category_key IS NOT NULL))
UNION ALL
SELECT 'bridge_film_actor' AS table_name, 'fk_bridge_film_actor_film' AS constraint_name, 'film_key' AS column_name, CAST(film_key AS VARCHAR) AS bad_value
FROM bridge_film_actor WHERE (film_key IS NULL OR film_key NOT IN (SELECT film_key FROM dim_film_strict WHERE film_key IS NOT NULL))
UNION ALL
SELECT 'bridge_film_actor' AS table_name, 'fk_bridge_film_actor_actor' AS constraint_name, 'actor_key' AS column_name, CAST(actor_key AS VARCHAR) AS bad_value
FROM bridge_film_actor WHERE (actor_key IS NULL OR actor_key NOT IN (SELECT actor_key FROM dim_actor_strict WHERE actor_key IS NOT NULL))
UNION ALL
SELECT 'fact_rental' AS table_name, 'fk_fact_rental_date_rental' AS constraint_name, 'date_key_rental' AS column_name, CAST(date_key_rental AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE (date_key_rental IS NULL OR date_key_rental NOT IN (SELECT date_key FROM dim_date_dense WHERE date_key IS NOT NULL))
UNION ALL
SELECT 'fact_rental' AS table_name, 'fk_fact_rental_date_return' AS constraint_name, 'date_key_return' AS column_name, CAST(date_key_return AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE (date_key_return IS NULL OR date_key_return NOT IN (SELECT date_key FROM dim_date_dense WHERE date_key IS NOT NULL))
UNION ALL
SELECT 'fact_rental' AS table_name, 'fk_fact_rental_customer' AS constraint_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE (customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customer_strict WHERE customer_key IS NOT NULL))
UNION ALL
SELECT 'fact_rental' AS table_name, 'fk_fact_rental_film' AS constraint_name, 'film_key' AS column_name, CAST(film_key AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE (film_key IS NULL OR film_key NOT IN (SELECT film_key FROM dim_film_strict WHERE film_key IS NOT NULL))
UNION ALL
SELECT 'fact_rental' AS table_name, 'fk_fact_rental_store' AS constraint_name, 'store_key' AS column_name, CAST(store_key AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE (store_key IS NULL OR store_key NOT IN (SELECT store_key FROM dim_store_strict WHERE store_key IS NOT NULL))
UNION ALL
SELECT 'fact_rental' AS table_name, 'fk_fact_rental_staff' AS constraint_name, 'staff_key' AS column_name, CAST(staff_key AS VARCHAR) AS bad_value
FROM fact_rental_strict WHERE (staff_key IS NULL OR staff_key NOT IN (SELECT staff_key FROM dim_staff_strict WHERE staff_key IS NOT NULL))
UNION ALL
SELECT 'fact_payment' AS table_name, 'fk_fact_payment_date' AS constraint_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE (date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dim_date_dense WHERE date_key IS NOT NULL))
UNION ALL
SELECT 'fact_payment' AS table_name, 'fk_fact_payment_customer' AS constraint_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE (customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customer_strict WHERE customer_key IS NOT NULL))
UNION ALL
SELECT 'fact_payment' AS table_name, 'fk_fact_payment_staff' AS constraint_name, 'staff_key' AS column_name, CAST(staff_key AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE (staff_key IS NULL OR staff_key NOT IN (SELECT staff_key FROM dim_staff_strict WHERE staff_key IS NOT NULL))
UNION ALL
SELECT 'fact_payment' AS table_name, 'fk_fact_payment_store' AS constraint_name, 'store_key' AS column_name, CAST(store_key AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE (store_key IS NULL OR store_key NOT IN (SELECT store_key FROM dim_store_strict WHERE store_key IS NOT NULL))
UNION ALL
SELECT 'fact_payment' AS table_name, 'fk_fact_payment_film' AS constraint_name, 'film_key' AS column_name, CAST(film_key AS VARCHAR) AS bad_value
FROM fact_payment_strict WHERE (film_key IS NOT NULL AND film_key NOT IN (SELECT film_key FROM dim_film_strict WHERE film_key IS NOT NULL))
