-- needs: dim_film_strict, dim_category
bridge_film_category AS (
    SELECT DISTINCT f.film_key, c.category_key
    FROM film_category fc
    JOIN dim_film_strict f ON f.film_id = fc.film_id
    JOIN dim_category c ON c.category_id = fc.category_id
)
