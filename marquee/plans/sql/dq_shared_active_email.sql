-- needs: current_customers
SELECT 'DQ-07' AS rule_id, 'Duplicate email found among active customers' AS issue, email, count(*) AS occurrences
FROM current_customers
WHERE active = 1 AND email IS NOT NULL
GROUP BY email
HAVING count(*) >= 2
