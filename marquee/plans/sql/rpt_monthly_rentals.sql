-- needs: fact_rental_strict, dim_date_dense
SELECT d.year, d.month_number, d.month_name, count(*) AS total_rentals
FROM fact_rental_strict r JOIN dim_date_dense d ON d.date_key = r.date_key_rental
GROUP BY d.year, d.month_number, d.month_name
