-- needs: fact_rental_strict, dim_film_strict, dim_customer_strict, dim_date_dense
SELECT r.rental_id, f.title, f.replacement_cost, c.full_name AS customer_name, c.email, c.phone, c.city,
       d.full_date AS rental_date, CAST(datediff('day', d.full_date, DATE '2024-01-31') AS INTEGER) AS days_since_rental
FROM fact_rental_strict r
JOIN dim_film_strict f ON f.film_key = r.film_key
JOIN dim_customer_strict c ON c.customer_key = r.customer_key
JOIN dim_date_dense d ON d.date_key = r.date_key_rental
WHERE r.is_returned = 0
