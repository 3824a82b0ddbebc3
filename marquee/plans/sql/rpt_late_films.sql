-- needs: fact_rental_strict, dim_film_strict
SELECT CAST(row_number() OVER (ORDER BY late_return_pct DESC, film_id) AS INTEGER) AS rank, *
FROM (
    SELECT film_id, title, allowed_days, total_rentals, late_returns,
           CAST(sign(late_returns) * ((2 * abs(CAST(late_returns AS BIGINT)) * 10000 + CAST(total_rentals AS BIGINT)) // (2 * CAST(total_rentals AS BIGINT))) AS DOUBLE) / 100.0 AS late_return_pct,
           CAST(sign(overdue) * ((2 * abs(CAST(overdue AS BIGINT)) * 100 + CAST(total_rentals AS BIGINT)) // (2 * CAST(total_rentals AS BIGINT))) AS DOUBLE) / 100.0 AS avg_days_overdue
    FROM (
        SELECT f.film_id, f.title, CAST(f.rental_duration_days AS INTEGER) AS allowed_days,
               count(*) AS total_rentals, CAST(sum(r.is_late_return) AS BIGINT) AS late_returns,
               sum(r.days_overdue) AS overdue
        FROM fact_rental_strict r JOIN dim_film_strict f ON f.film_key = r.film_key
        WHERE r.is_returned = 1
        GROUP BY f.film_id, f.title, f.rental_duration_days
        HAVING sum(r.is_late_return) > 0
    ) AS g
) AS t
ORDER BY late_return_pct DESC, film_id
LIMIT 10
