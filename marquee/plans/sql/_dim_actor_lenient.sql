dim_actor_lenient AS (
    SELECT row_number() OVER (ORDER BY actor_id) AS actor_key,
           actor_id,
           array_to_string(list_transform(regexp_extract_all(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS full_name
    FROM actor
)
