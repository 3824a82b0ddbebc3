-- needs: fact_payment_strict
SELECT 'OLTP Total Payment Amount' AS source, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS total_records
FROM payment
UNION ALL
SELECT 'DW Total Payment Amount', CAST(sum(payment_amount) AS DECIMAL(22,2)), count(*) FROM fact_payment_strict
