-- needs: current_rentals
SELECT i.store_id, count(*) AS open_rentals
FROM current_rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.return_date IS NULL
GROUP BY i.store_id
