-- needs: current_customers
dim_customer_lenient AS (
    SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key,
           c.customer_id,
           array_to_string(list_transform(regexp_extract_all(regexp_replace(c.first_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') || ' ' || array_to_string(list_transform(regexp_extract_all(regexp_replace(c.last_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS full_name,
           COALESCE(c.email, 'unknown@unknown.com') AS email,
           CASE WHEN c.active = 1 THEN 'Active' WHEN c.active = 0 THEN 'Inactive' END AS active_status,
           COALESCE(c.address, 'Unknown') AS address,
           c.address2,
           COALESCE(c.district, 'Unknown') AS district,
           COALESCE(g.city, 'Unknown') AS city,
           COALESCE(g.country, 'Unknown') AS country,
           c.postal_code,
           c.phone,
           CAST(c.create_date AS DATE) AS customer_since
    FROM current_customers c
    LEFT JOIN city g ON g.city_id = c.city_id
)
