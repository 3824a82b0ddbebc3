dim_store_strict AS (
    SELECT row_number() OVER (ORDER BY s.store_id) AS store_key,
           s.store_id,
           trim(m.first_name, ' ') || ' ' || trim(m.last_name, ' ') AS manager_full_name,
           trim(s.address, ' ') AS address,
           trim(s.address2, ' ') AS address2,
           trim(s.district, ' ') AS district,
           trim(g.city, ' ') AS city,
           trim(g.country, ' ') AS country,
           s.postal_code,
           s.phone
    FROM store s
    JOIN staff m ON m.staff_id = s.manager_staff_id
    JOIN city g ON g.city_id = s.city_id
)
