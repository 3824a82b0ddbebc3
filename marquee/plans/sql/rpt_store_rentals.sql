-- needs: fact_rental_strict, dim_store_strict
SELECT s.store_id, s.city, s.country, s.manager_full_name, count(*) AS total_rentals
FROM fact_rental_strict r JOIN dim_store_strict s ON s.store_key = r.store_key
GROUP BY s.store_id, s.city, s.country, s.manager_full_name
