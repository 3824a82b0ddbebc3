-- needs: current_rentals
SELECT 'DQ-01' AS rule_id, 'NULL rental_date found' AS issue, rental_id, rental_date
FROM current_rentals WHERE rental_date IS NULL
