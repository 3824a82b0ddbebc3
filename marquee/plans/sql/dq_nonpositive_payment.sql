-- needs: distinct_payments
SELECT 'DQ-03' AS rule_id, 'Payment amount is zero or negative' AS issue, payment_id, customer_id,
       CAST(amount AS DECIMAL(12,2)) AS amount, payment_date
FROM distinct_payments WHERE amount <= 0
