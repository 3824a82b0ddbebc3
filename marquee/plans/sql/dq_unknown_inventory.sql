-- needs: current_rentals
SELECT 'DQ-04' AS rule_id, 'Rental references non-existent inventory_id' AS issue, r.rental_id, r.inventory_id
FROM current_rentals r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE i.inventory_id IS NULL
