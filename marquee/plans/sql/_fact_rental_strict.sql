-- needs: current_rentals, dim_film_strict, dim_store_strict, dim_customer_strict, dim_staff_strict
fact_rental_strict AS (
    SELECT r.rental_id,
           CAST(year(r.rental_date) * 10000 + month(r.rental_date) * 100 + day(r.rental_date) AS INTEGER) AS date_key_rental,
           COALESCE(CAST(year(r.return_date) * 10000 + month(r.return_date) * 100 + day(r.return_date) AS INTEGER), -1) AS date_key_return,
           c.customer_key, f.film_key, s.store_key, st.staff_key,
           CAST(CASE WHEN r.return_date IS NOT NULL THEN datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) END AS INTEGER) AS rental_duration_days,
           CAST(f.rental_duration_days AS INTEGER) AS expected_duration_days,
           CAST(CASE WHEN r.return_date IS NOT NULL THEN greatest(datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration_days, 0) END AS INTEGER) AS days_overdue,
           CAST(CASE WHEN r.return_date IS NOT NULL THEN CASE WHEN datediff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) > f.rental_duration_days THEN 1 ELSE 0 END END AS INTEGER) AS is_late_return,
           CAST(CASE WHEN r.return_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_returned,
           1 AS rental_count
    FROM current_rentals r
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN dim_film_strict f ON f.film_id = i.film_id
    JOIN dim_store_strict s ON s.store_id = i.store_id
    JOIN dim_customer_strict c ON c.customer_id = r.customer_id
    JOIN dim_staff_strict st ON st.staff_id = r.staff_id
    WHERE r.rental_date IS NOT NULL
)
