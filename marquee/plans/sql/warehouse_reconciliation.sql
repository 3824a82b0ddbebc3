-- needs: current_rentals, distinct_payments, fact_rental_strict, fact_payment_strict
SELECT check_name, oltp_value, dw_value,
       CASE WHEN check_name = 'Total Revenue' AND abs(COALESCE(oltp_value, 0) - COALESCE(dw_value, 0)) < 0.01 THEN 'PASS'
            WHEN check_name <> 'Total Revenue' AND oltp_value = dw_value THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM (
    SELECT 'Total Rentals' AS check_name, CAST((SELECT count(*) FROM current_rentals) AS DECIMAL(20,2)) AS oltp_value,
           CAST((SELECT count(*) FROM fact_rental_strict) AS DECIMAL(20,2)) AS dw_value
    UNION ALL
    SELECT 'Total Payments', CAST((SELECT count(*) FROM distinct_payments) AS DECIMAL(20,2)),
           CAST((SELECT count(*) FROM fact_payment_strict) AS DECIMAL(20,2))
    UNION ALL
    SELECT 'Total Revenue', CAST((SELECT sum(amount) FROM distinct_payments) AS DECIMAL(20,2)),
           CAST((SELECT sum(payment_amount) FROM fact_payment_strict) AS DECIMAL(20,2))
) AS t
