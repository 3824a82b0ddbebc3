dim_staff_lenient AS (
    SELECT row_number() OVER (ORDER BY staff_id) AS staff_key,
           staff_id,
           array_to_string(list_transform(regexp_extract_all(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS full_name,
           COALESCE(email, 'unknown@unknown.com') AS email,
           CASE WHEN active = 1 THEN 'Active' WHEN active = 0 THEN 'Inactive' END AS active_status,
           store_id
    FROM staff
)
