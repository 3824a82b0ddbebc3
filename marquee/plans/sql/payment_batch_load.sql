-- needs: distinct_payments
SELECT staff_id, CAST(payment_date AS DATE) AS payment_day, count(*) AS delivered, count(*) FILTER (fails) AS failing,
       count(*) FILTER (fails) = 0 AS loaded,
       CAST(CASE WHEN count(*) FILTER (fails) = 0 THEN sum(amount) ELSE 0 END AS DECIMAL(22,2)) AS loaded_amount
FROM (
    SELECT *, amount < 0 OR customer_id NOT IN (SELECT customer_id FROM renter)
              OR staff_id NOT IN (SELECT staff_id FROM staff) AS fails
    FROM distinct_payments
)
GROUP BY staff_id, CAST(payment_date AS DATE)
