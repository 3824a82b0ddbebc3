current_rentals AS (
    SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY rental_id
            ORDER BY last_update DESC, (return_date IS NOT NULL) DESC, return_date DESC NULLS LAST,
                     rental_date DESC NULLS LAST, inventory_id DESC, customer_id DESC, staff_id DESC
        ) AS rn
        FROM rental
    ) AS versions
    WHERE rn = 1
)
