-- needs: fact_rental_strict, bridge_film_category, dim_category
SELECT c.category_name, count(*) AS total_rentals, count(DISTINCT r.customer_key) AS unique_customers
FROM fact_rental_strict r
JOIN bridge_film_category b ON b.film_key = r.film_key
JOIN dim_category c ON c.category_key = b.category_key
GROUP BY c.category_key, c.category_name
