current_customers AS (
    SELECT customer_id, store_id, first_name, last_name, email, address, address2, district, city_id,
           postal_code, phone, active, create_date, last_update
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn
        FROM renter
    ) AS versions
    WHERE rn = 1
)
