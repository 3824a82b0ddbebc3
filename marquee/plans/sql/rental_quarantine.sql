-- needs: current_rentals
SELECT r.rental_id, v.versions,
       CASE WHEN r.rental_date IS NULL THEN 'missing_rental_date'
            WHEN r.return_date < r.rental_date THEN 'return_before_rental'
            WHEN r.inventory_id IS NULL OR r.inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL) THEN 'unknown_inventory'
            WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            WHEN r.staff_id IS NULL OR r.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) THEN 'unknown_staff'
       END AS reason
FROM current_rentals r JOIN (SELECT rental_id, count(*) AS versions FROM rental GROUP BY rental_id) v
  ON v.rental_id = r.rental_id
