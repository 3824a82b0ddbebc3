SELECT 'DQ-08' AS rule_id, 'Film rental_rate is zero or negative' AS issue, film_id, title,
       CAST(rental_rate AS DECIMAL(12,2)) AS rental_rate
FROM film WHERE rental_rate <= 0
