-- needs: distinct_payments, current_rentals, dim_customer_strict, dim_staff_strict, dim_store_strict, dim_film_strict
fact_payment_strict AS (
    SELECT p.payment_id,
           CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INTEGER) AS date_key,
           c.customer_key, st.staff_key, s.store_key, f.film_key, p.rental_id,
           CAST(p.amount AS DECIMAL(12,2)) AS payment_amount,
           1 AS payment_count
    FROM distinct_payments p
    JOIN dim_customer_strict c ON c.customer_id = p.customer_id
    JOIN dim_staff_strict st ON st.staff_id = p.staff_id
    JOIN dim_store_strict s ON s.store_id = st.store_id
    LEFT JOIN current_rentals r ON r.rental_id = p.rental_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN dim_film_strict f ON f.film_id = i.film_id
)
