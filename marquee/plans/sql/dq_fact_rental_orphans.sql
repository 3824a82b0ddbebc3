-- needs: fact_rental_strict, dim_customer_strict, dim_film_strict, dim_store_strict, dim_staff_strict
SELECT 'DQ-13a' AS rule_id, 'Orphan customer_key in fact_rental' AS issue, r.rental_id, r.customer_key AS key_value
FROM fact_rental_strict r LEFT JOIN dim_customer_strict d ON d.customer_key = r.customer_key WHERE d.customer_key IS NULL
UNION ALL
SELECT 'DQ-13b', 'Orphan film_key in fact_rental', r.rental_id, r.film_key
FROM fact_rental_strict r LEFT JOIN dim_film_strict d ON d.film_key = r.film_key WHERE d.film_key IS NULL
UNION ALL
SELECT 'DQ-13c', 'Orphan store_key in fact_rental', r.rental_id, r.store_key
FROM fact_rental_strict r LEFT JOIN dim_store_strict d ON d.store_key = r.store_key WHERE d.store_key IS NULL
UNION ALL
SELECT 'DQ-13d', 'Orphan staff_key in fact_rental', r.rental_id, r.staff_key
FROM fact_rental_strict r LEFT JOIN dim_staff_strict d ON d.staff_key = r.staff_key WHERE d.staff_key IS NULL
