-- needs: fact_rental_strict, fact_payment_strict, dim_customer_strict
SELECT CAST(row_number() OVER (ORDER BY total_rentals DESC, country, city) AS INTEGER) AS rank, *
FROM (
    SELECT c.country, c.city, count(*) AS unique_customers, CAST(sum(r.n) AS BIGINT) AS total_rentals,
           CAST(COALESCE(sum(p.amount), 0) AS DECIMAL(22,2)) AS total_revenue
    FROM (SELECT customer_key, count(*) AS n FROM fact_rental_strict GROUP BY customer_key) r
    JOIN dim_customer_strict c ON c.customer_key = r.customer_key
    LEFT JOIN (SELECT customer_key, sum(payment_amount) AS amount FROM fact_payment_strict GROUP BY customer_key) p
           ON p.customer_key = r.customer_key
    GROUP BY c.country, c.city
) AS t
ORDER BY total_rentals DESC, country, city
LIMIT 15
