-- needs: fact_rental_strict, bridge_film_category, dim_category
SELECT category_name, CAST(sign(days) * ((2 * abs(CAST(days AS BIGINT)) * 100 + CAST(n AS BIGINT)) // (2 * CAST(n AS BIGINT))) AS DOUBLE) / 100.0 AS avg_actual_days, allowed_days, total_rentals
FROM (
    SELECT c.category_key, c.category_name, sum(r.rental_duration_days) AS days, count(*) AS n,
           CAST(max(r.expected_duration_days) AS INTEGER) AS allowed_days, count(*) AS total_rentals
    FROM fact_rental_strict r
    JOIN bridge_film_category b ON b.film_key = r.film_key
    JOIN dim_category c ON c.category_key = b.category_key
    WHERE r.is_returned = 1
    GROUP BY c.category_key, c.category_name
) AS t
