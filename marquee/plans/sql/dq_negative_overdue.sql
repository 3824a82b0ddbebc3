-- needs: fact_rental_strict
SELECT 'DQ-15' AS rule_id, 'days_overdue is negative in fact_rental' AS issue, rental_id, rental_duration_days,
       expected_duration_days, days_overdue
FROM fact_rental_strict WHERE days_overdue < 0
