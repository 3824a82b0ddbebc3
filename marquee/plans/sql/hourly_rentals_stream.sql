-- needs: current_rentals
SELECT i.store_id, date_trunc('hour', r.rental_date) AS window_start, count(*) AS rentals
FROM current_rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.rental_date IS NOT NULL
GROUP BY i.store_id, date_trunc('hour', r.rental_date)
