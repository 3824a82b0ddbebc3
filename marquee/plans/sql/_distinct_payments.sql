distinct_payments AS (
    SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update
    FROM payment
)
