-- needs: distinct_payments
SELECT CAST(payment_date AS DATE) AS payment_day, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       count(*) AS payments
FROM distinct_payments
GROUP BY CAST(payment_date AS DATE)
