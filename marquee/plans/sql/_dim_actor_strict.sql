dim_actor_strict AS (
    SELECT row_number() OVER (ORDER BY actor_id) AS actor_key,
           actor_id,
           upper(trim(first_name, ' ')[1]) || lower(trim(first_name, ' ')[2:]) || ' '
           || upper(trim(last_name, ' ')[1]) || lower(trim(last_name, ' ')[2:]) AS full_name
    FROM actor
)
