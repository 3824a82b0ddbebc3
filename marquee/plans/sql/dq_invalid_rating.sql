SELECT 'DQ-09' AS rule_id, 'Film has invalid rating value' AS issue, film_id, title, rating
FROM film WHERE rating IS NULL OR rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
