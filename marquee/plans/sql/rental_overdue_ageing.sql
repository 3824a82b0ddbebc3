-- needs: fact_rental_strict, dim_date_dense, dim_film_strict, dim_store_strict
SELECT s.store_id, t.ageing_bucket, count(*) AS open_rentals, CAST(sum(t.replacement_cost) AS DECIMAL(22,2)) AS replacement_value
FROM (
    SELECT r.store_key, f.replacement_cost,
           CASE WHEN late <= 0 THEN 'not yet due' WHEN late <= 7 THEN '1-7 days' WHEN late <= 30 THEN '8-30 days'
                WHEN late <= 90 THEN '31-90 days' ELSE 'over 90 days' END AS ageing_bucket
    FROM (
        SELECT r.*, datediff('day', d.full_date, DATE '2024-01-31') - r.expected_duration_days AS late
        FROM fact_rental_strict r JOIN dim_date_dense d ON d.date_key = r.date_key_rental
        WHERE r.is_returned = 0
    ) r
    JOIN dim_film_strict f ON f.film_key = r.film_key
) t
JOIN dim_store_strict s ON s.store_key = t.store_key
GROUP BY s.store_id, t.ageing_bucket
