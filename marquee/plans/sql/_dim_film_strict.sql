dim_film_strict AS (
    SELECT row_number() OVER (ORDER BY film_id) AS film_key,
           film_id,
           trim(title, ' ') AS title,
           description,
           release_year,
           trim(language, ' ') AS language,
           trim(original_language, ' ') AS original_language,
           CAST(rental_rate AS DECIMAL(12,2)) AS rental_rate,
           rental_duration AS rental_duration_days,
           length AS length_minutes,
           CAST(replacement_cost AS DECIMAL(12,2)) AS replacement_cost,
           rating,
           special_features
    FROM film
)
