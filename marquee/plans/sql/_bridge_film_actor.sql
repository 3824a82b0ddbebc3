-- needs: dim_film_strict, dim_actor_strict
bridge_film_actor AS (
    SELECT DISTINCT f.film_key, a.actor_key
    FROM film_actor fa
    JOIN dim_film_strict f ON f.film_id = fa.film_id
    JOIN dim_actor_strict a ON a.actor_id = fa.actor_id
)
