-- needs: current_rentals, distinct_payments, fact_rental_strict, fact_payment_strict, dim_customer_strict, dim_film_strict, dim_store_strict, dim_staff_strict, dim_customer_lenient, dim_staff_lenient
SELECT 'DQ-11' AS rule_id, 'Record count check: fact_rental vs source rental' AS check_or_issue, CAST(NULL AS BIGINT) AS record_id,
       CAST((SELECT count(*) FROM current_rentals) - (SELECT count(*) FROM fact_rental_strict) AS DECIMAL(20,2)) AS difference
UNION ALL
SELECT 'DQ-12', 'Payment total reconciliation', NULL,
       CAST((SELECT sum(amount) FROM distinct_payments) - (SELECT sum(payment_amount) FROM fact_payment_strict) AS DECIMAL(20,2))
UNION ALL
SELECT 'DQ-13a', 'Orphan customer_key in fact_rental', r.rental_id, NULL
FROM fact_rental_strict r LEFT JOIN dim_customer_strict d ON d.customer_key = r.customer_key WHERE d.customer_key IS NULL
UNION ALL
SELECT 'DQ-13b', 'Orphan film_key in fact_rental', r.rental_id, NULL
FROM fact_rental_strict r LEFT JOIN dim_film_strict d ON d.film_key = r.film_key WHERE d.film_key IS NULL
UNION ALL
SELECT 'DQ-13c', 'Orphan store_key in fact_rental', r.rental_id, NULL
FROM fact_rental_strict r LEFT JOIN dim_store_strict d ON d.store_key = r.store_key WHERE d.store_key IS NULL
UNION ALL
SELECT 'DQ-13d', 'Orphan staff_key in fact_rental', r.rental_id, NULL
FROM fact_rental_strict r LEFT JOIN dim_staff_strict d ON d.staff_key = r.staff_key WHERE d.staff_key IS NULL
UNION ALL
SELECT 'DQ-14a', 'Invalid active_status in dim_customer', customer_key, NULL
FROM dim_customer_lenient WHERE active_status IS NOT NULL AND active_status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'DQ-14b', 'Invalid active_status in dim_staff', staff_key, NULL
FROM dim_staff_lenient WHERE active_status IS NOT NULL AND active_status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'DQ-15', 'days_overdue is negative in fact_rental', rental_id, NULL
FROM fact_rental_strict WHERE days_overdue < 0
