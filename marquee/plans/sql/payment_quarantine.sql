SELECT p.payment_id, p.copies,
       CASE WHEN p.amount <= 0 THEN 'nonpositive_amount'
            WHEN p.customer_id IS NULL OR p.customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
            WHEN p.staff_id IS NULL OR p.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) THEN 'unknown_staff'
            WHEN p.rental_id IS NOT NULL AND p.rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL) THEN 'unknown_rental'
       END AS reason
FROM (SELECT payment_id, any_value(customer_id) AS customer_id, any_value(staff_id) AS staff_id,
             any_value(rental_id) AS rental_id, any_value(amount) AS amount, count(*) AS copies
      FROM payment GROUP BY payment_id) AS p
