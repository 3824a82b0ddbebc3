-- needs: fact_rental_strict, fact_payment_strict, dim_date_dense, bridge_film_category, dim_category
SELECT c.category_name, m.year, m.month_number,
       CAST(COALESCE(sum(m.n), 0) AS BIGINT) AS total_rentals,
       CAST(COALESCE(sum(m.amount), 0) AS DECIMAL(22,2)) AS total_revenue
FROM (
    SELECT COALESCE(a.film_key, b.film_key) AS film_key, COALESCE(a.year, b.year) AS year,
           COALESCE(a.month_number, b.month_number) AS month_number, a.n, b.amount
    FROM (SELECT r.film_key, d.year, d.month_number, count(*) AS n
          FROM fact_rental_strict r JOIN dim_date_dense d ON d.date_key = r.date_key_rental
          GROUP BY r.film_key, d.year, d.month_number) a
    FULL OUTER JOIN
         (SELECT r.film_key, d.year, d.month_number, sum(p.payment_amount) AS amount
          FROM fact_payment_strict p
          JOIN fact_rental_strict r ON r.rental_id = p.rental_id
          JOIN dim_date_dense d ON d.date_key = p.date_key
          GROUP BY r.film_key, d.year, d.month_number) b
      ON a.film_key = b.film_key AND a.year = b.year AND a.month_number = b.month_number
) m
JOIN bridge_film_category bc ON bc.film_key = m.film_key
JOIN dim_category c ON c.category_key = bc.category_key
GROUP BY c.category_key, c.category_name, m.year, m.month_number
