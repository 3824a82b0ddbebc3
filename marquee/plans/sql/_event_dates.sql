-- needs: current_rentals
event_dates AS (
    SELECT CAST(rental_date AS DATE) AS d FROM current_rentals WHERE rental_date IS NOT NULL
    UNION ALL
    SELECT CAST(return_date AS DATE) FROM current_rentals WHERE return_date IS NOT NULL
    UNION ALL
    SELECT CAST(payment_date AS DATE) FROM payment WHERE payment_date IS NOT NULL
)
