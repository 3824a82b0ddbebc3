-- needs: fact_rental_strict, dim_film_strict
SELECT CAST(row_number() OVER (ORDER BY total_rentals DESC, film_id) AS INTEGER) AS rank, *
FROM (
    SELECT f.film_id, f.title AS film_title, f.rating, f.language, count(*) AS total_rentals
    FROM fact_rental_strict r JOIN dim_film_strict f ON f.film_key = r.film_key
    GROUP BY f.film_id, f.title, f.rating, f.language
) AS t
ORDER BY total_rentals DESC, film_id
LIMIT 10
