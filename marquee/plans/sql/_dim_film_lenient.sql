dim_film_lenient AS (
    SELECT row_number() OVER (ORDER BY film_id) AS film_key,
           film_id,
           array_to_string(list_transform(regexp_extract_all(regexp_replace(title, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS title,
           COALESCE(description, '') AS description,
           release_year,
           COALESCE(language, 'Unknown') AS language,
           original_language,
           CAST(rental_rate AS DECIMAL(12,2)) AS rental_rate,
           rental_duration AS rental_duration_days,
           length AS length_minutes,
           CAST(replacement_cost AS DECIMAL(12,2)) AS replacement_cost,
           COALESCE(rating, 'Unrated') AS rating,
           COALESCE(special_features, '') AS special_features
    FROM film
)
