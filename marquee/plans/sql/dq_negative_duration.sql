-- needs: current_rentals
SELECT 'DQ-10' AS rule_id, 'rental_duration_days is negative' AS issue, rental_id, rental_date, return_date,
       CAST(datediff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) AS INTEGER) AS rental_duration_days
FROM current_rentals
WHERE datediff('day', CAST(rental_date AS DATE), CAST(return_date AS DATE)) < 0
