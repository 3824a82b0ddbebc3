-- needs: fact_rental_strict, bridge_film_actor, dim_actor_strict
SELECT CAST(row_number() OVER (ORDER BY total_rentals_for_their_films DESC, actor_id) AS INTEGER) AS rank, *
FROM (
    SELECT a.actor_id, a.full_name AS actor_name, count(DISTINCT r.film_key) AS films_in_warehouse,
           count(*) AS total_rentals_for_their_films
    FROM fact_rental_strict r
    JOIN bridge_film_actor b ON b.film_key = r.film_key
    JOIN dim_actor_strict a ON a.actor_key = b.actor_key
    GROUP BY a.actor_id, a.full_name
) AS t
ORDER BY total_rentals_for_their_films DESC, actor_id
LIMIT 10
