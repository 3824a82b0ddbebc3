-- needs: fact_rental_strict, bridge_film_category, dim_category, dim_film_strict
SELECT category_name, film_id, title, allowed_duration, CAST(sign(days) * ((2 * abs(CAST(days AS BIGINT)) * 100 + CAST(n AS BIGINT)) // (2 * CAST(n AS BIGINT))) AS DOUBLE) / 100.0 AS avg_actual_duration, total_rentals
FROM (
    SELECT c.category_name, f.film_id, f.title, CAST(f.rental_duration_days AS INTEGER) AS allowed_duration,
           sum(r.rental_duration_days) AS days, count(*) AS n, count(*) AS total_rentals
    FROM fact_rental_strict r
    JOIN bridge_film_category b ON b.film_key = r.film_key
    JOIN dim_category c ON c.category_key = b.category_key
    JOIN dim_film_strict f ON f.film_key = r.film_key
    WHERE r.is_returned = 1
    GROUP BY c.category_key, c.category_name, f.film_id, f.title, f.rental_duration_days
) AS t
