-- needs: current_rentals
SELECT 'DQ-06' AS rule_id, 'Rental cannot resolve to a film or store via inventory' AS issue,
       r.rental_id, r.inventory_id, i.film_id, i.store_id
FROM current_rentals r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN store s ON s.store_id = i.store_id
WHERE i.inventory_id IS NULL OR f.film_id IS NULL OR s.store_id IS NULL
