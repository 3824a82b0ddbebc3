-- needs: fact_rental_strict, dim_film_strict
SELECT CAST(COALESCE(sum(f.replacement_cost), 0) AS DECIMAL(22,2)) AS total_replacement_value,
       count(*) AS unreturned_count
FROM fact_rental_strict r JOIN dim_film_strict f ON f.film_key = r.film_key
WHERE r.is_returned = 0
