-- needs: current_rentals
SELECT 'DQ-02' AS rule_id, 'return_date is before rental_date' AS issue, rental_id, rental_date, return_date,
       CAST(datediff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) AS INTEGER) AS days_difference
FROM current_rentals WHERE return_date < rental_date
