-- needs: dim_customer_lenient, dim_staff_lenient
SELECT 'DQ-14a' AS rule_id, 'Invalid active_status in dim_customer' AS issue, customer_key AS key, full_name, active_status
FROM dim_customer_lenient WHERE active_status IS NOT NULL AND active_status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'DQ-14b', 'Invalid active_status in dim_staff', staff_key, full_name, active_status
FROM dim_staff_lenient WHERE active_status IS NOT NULL AND active_status NOT IN ('Active', 'Inactive')
