-- needs: fact_rental_strict, fact_payment_strict, dim_film_strict
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, film_id) AS INTEGER) AS rank, *
FROM (
    SELECT f.film_id, f.title AS film_title, f.rental_rate, f.rating,
           CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
    FROM fact_payment_strict p
    JOIN fact_rental_strict r ON r.rental_id = p.rental_id
    JOIN dim_film_strict f ON f.film_key = r.film_key
    GROUP BY f.film_id, f.title, f.rental_rate, f.rating
) AS t
ORDER BY total_revenue DESC, film_id
LIMIT 10
