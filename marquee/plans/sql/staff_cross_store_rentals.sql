-- needs: fact_rental_strict, dim_staff_strict, dim_store_strict
SELECT s.store_id AS copy_store_id, st.store_id AS staff_store_id, count(*) AS rentals,
       count(DISTINCT r.staff_key) AS staff_members
FROM fact_rental_strict r
JOIN dim_store_strict s ON s.store_key = r.store_key
JOIN dim_staff_strict st ON st.staff_key = r.staff_key
WHERE s.store_id IS DISTINCT FROM st.store_id
GROUP BY s.store_id, st.store_id
