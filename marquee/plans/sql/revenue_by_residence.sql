-- needs: distinct_payments
WITH homes AS (
    -- Every delivered row tells where the customer lived from then on.
    SELECT DISTINCT customer_id, last_update, city_id FROM renter
), placed AS (
    SELECT p.customer_id, p.amount, coalesce(
        (SELECT arg_max(h.city_id, h.last_update) FROM homes h WHERE h.customer_id = p.customer_id AND h.last_update <= p.payment_date),
        (SELECT arg_min(h.city_id, h.last_update) FROM homes h WHERE h.customer_id = p.customer_id)
    ) AS city_id
    FROM distinct_payments p
), named AS (
    SELECT coalesce(c.country, 'Unknown') AS country, coalesce(c.city, 'Unknown') AS city, customer_id, amount
    FROM placed LEFT JOIN city c USING (city_id)
)
SELECT 'city' AS level, country, city, count(*) AS payments, count(DISTINCT customer_id) AS paying_customers,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM named GROUP BY country, city
UNION ALL
SELECT 'country', country, '', count(*), count(DISTINCT customer_id), CAST(sum(amount) AS DECIMAL(22,2)) FROM named GROUP BY country
UNION ALL
SELECT 'all', '', '', count(*), count(DISTINCT customer_id), CAST(sum(amount) AS DECIMAL(22,2)) FROM named HAVING count(*) > 0
