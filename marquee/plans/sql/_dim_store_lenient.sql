dim_store_lenient AS (
    SELECT row_number() OVER (ORDER BY s.store_id) AS store_key,
           s.store_id,
           array_to_string(list_transform(regexp_extract_all(regexp_replace(m.first_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all(regexp_replace(m.last_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS manager_full_name,
           s.address,
           s.address2,
           s.district,
           COALESCE(g.city, 'Unknown') AS city,
           COALESCE(g.country, 'Unknown') AS country,
           s.postal_code,
           s.phone
    FROM store s
    LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
    LEFT JOIN city g ON g.city_id = s.city_id
)
