-- needs: current_customers
dim_customer_strict AS (
    SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key,
           c.customer_id,
           trim(c.first_name, ' ') || ' ' || trim(c.last_name, ' ') AS full_name,
           COALESCE(trim(c.email, ' '), 'N/A') AS email,
           CASE WHEN c.active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status,
           trim(c.address, ' ') AS address,
           trim(c.address2, ' ') AS address2,
           trim(c.district, ' ') AS district,
           trim(g.city, ' ') AS city,
           trim(g.country, ' ') AS country,
           c.postal_code,
           c.phone,
           CAST(c.create_date AS DATE) AS customer_since
    FROM current_customers c
    JOIN city g ON g.city_id = c.city_id
)
