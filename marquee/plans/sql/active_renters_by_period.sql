-- needs: fact_rental_strict, dim_store_strict
WITH rented AS (
    SELECT CAST(s.store_id AS VARCHAR) AS store, r.customer_key, strptime(CAST(r.date_key_rental AS VARCHAR), '%Y%m%d') AS day
    FROM fact_rental_strict r JOIN dim_store_strict s ON s.store_key = r.store_key
), scoped AS (
    SELECT * FROM rented UNION ALL SELECT 'all', customer_key, day FROM rented
), dated AS (
    SELECT store, customer_key, 'month' AS period, CAST(date_trunc('month', day) AS DATE) AS period_start FROM scoped
    UNION ALL SELECT store, customer_key, 'quarter', CAST(date_trunc('quarter', day) AS DATE) FROM scoped
    UNION ALL SELECT store, customer_key, 'year', CAST(date_trunc('year', day) AS DATE) FROM scoped
    UNION ALL SELECT store, customer_key, 'total', (SELECT CAST(date_trunc('month', min(day)) AS DATE) FROM rented) FROM scoped
)
SELECT store, period, period_start, count(*) AS rentals, count(DISTINCT customer_key) AS customers
FROM dated GROUP BY store, period, period_start
