dim_staff_strict AS (
    SELECT row_number() OVER (ORDER BY staff_id) AS staff_key,
           staff_id,
           trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
           COALESCE(trim(email, ' '), 'N/A') AS email,
           CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status,
           store_id
    FROM staff
)
