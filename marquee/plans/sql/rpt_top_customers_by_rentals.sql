-- needs: fact_rental_strict, dim_customer_strict
SELECT CAST(row_number() OVER (ORDER BY total_rentals DESC, customer_id) AS INTEGER) AS rank, *
FROM (
    SELECT c.customer_id, c.full_name AS customer_name, c.city, c.country, c.active_status,
           count(*) AS total_rentals
    FROM fact_rental_strict r JOIN dim_customer_strict c ON c.customer_key = r.customer_key
    GROUP BY c.customer_id, c.full_name, c.city, c.country, c.active_status
) AS t
ORDER BY total_rentals DESC, customer_id
LIMIT 10
