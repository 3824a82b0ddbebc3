-- needs: distinct_payments
SELECT 'DQ-05' AS rule_id, 'Payment references non-existent customer or staff' AS issue,
       p.payment_id, p.customer_id, p.staff_id
FROM distinct_payments p
WHERE p.customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)
   OR p.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
   OR p.customer_id IS NULL OR p.staff_id IS NULL
