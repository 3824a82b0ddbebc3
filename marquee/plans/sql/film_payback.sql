-- needs: fact_payment_strict, dim_film_strict
WITH copies AS (
    SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id
), films AS (
    SELECT f.film_key, f.film_id, c.copies, CAST(c.copies * f.replacement_cost AS DECIMAL(22,2)) AS cost
    FROM dim_film_strict f JOIN copies c ON c.film_id = f.film_id
), days AS (
    SELECT DISTINCT film_key, date_key FROM fact_payment_strict WHERE film_key IS NOT NULL
), earned AS (
    SELECT d.film_key, d.date_key, sum(p.payment_amount) AS earned
    FROM days d JOIN fact_payment_strict p ON p.film_key = d.film_key AND p.date_key <= d.date_key
    GROUP BY d.film_key, d.date_key
)
SELECT f.film_id, f.copies, f.cost,
       CAST(coalesce((SELECT sum(p.payment_amount) FROM fact_payment_strict p WHERE p.film_key = f.film_key), 0) AS DECIMAL(22,2)) AS revenue,
       (SELECT CAST(strptime(CAST(min(e.date_key) AS VARCHAR), '%Y%m%d') AS DATE) FROM earned e
        WHERE e.film_key = f.film_key AND e.earned >= f.cost) AS payback_day
FROM films f
