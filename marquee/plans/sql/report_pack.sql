-- needs: fact_rental_strict, dim_film_strict, fact_payment_strict, bridge_film_category, dim_category, dim_store_strict, dim_customer_strict, dim_date_dense, dim_staff_strict, bridge_film_actor, dim_actor_strict
SELECT 'rpt_top_films_by_rentals' AS report_name, count(*) AS row_count FROM (
SELECT CAST(row_number() OVER (ORDER BY total_rentals DESC, film_id) AS INTEGER) AS rank, *
FROM (
    SELECT f.film_id, f.title AS film_title, f.rating, f.language, count(*) AS total_rentals
    FROM fact_rental_strict r JOIN dim_film_strict f ON f.film_key = r.film_key
    GROUP BY f.film_id, f.title, f.rating, f.language
) AS t
ORDER BY total_rentals DESC, film_id
LIMIT 10
) AS rpt_top_films_by_rentals
UNION ALL
SELECT 'rpt_top_films_by_revenue' AS report_name, count(*) AS row_count FROM (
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
) AS rpt_top_films_by_revenue
UNION ALL
SELECT 'rpt_category_popularity' AS report_name, count(*) AS row_count FROM (
SELECT c.category_name, count(*) AS total_rentals, count(DISTINCT r.customer_key) AS unique_customers
FROM fact_rental_strict r
JOIN bridge_film_category b ON b.film_key = r.film_key
JOIN dim_category c ON c.category_key = b.category_key
GROUP BY c.category_key, c.category_name
) AS rpt_category_popularity
UNION ALL
SELECT 'rpt_store_rentals' AS report_name, count(*) AS row_count FROM (
SELECT s.store_id, s.city, s.country, s.manager_full_name, count(*) AS total_rentals
FROM fact_rental_strict r JOIN dim_store_strict s ON s.store_key = r.store_key
GROUP BY s.store_id, s.city, s.country, s.manager_full_name
) AS rpt_store_rentals
UNION ALL
SELECT 'rpt_store_revenue' AS report_name, count(*) AS row_count FROM (
SELECT s.store_id, s.city, s.country, s.manager_full_name,
       CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
FROM fact_payment_strict p JOIN dim_store_strict s ON s.store_key = p.store_key
GROUP BY s.store_id, s.city, s.country, s.manager_full_name
) AS rpt_store_revenue
UNION ALL
SELECT 'rpt_top_customers_by_rentals' AS report_name, count(*) AS row_count FROM (
SELECT CAST(row_number() OVER (ORDER BY total_rentals DESC, customer_id) AS INTEGER) AS rank, *
FROM (
    SELECT c.customer_id, c.full_name AS customer_name, c.city, c.country, c.active_status,
           count(*) AS total_rentals
    FROM fact_rental_strict r JOIN dim_customer_strict c ON c.customer_key = r.customer_key
    GROUP BY c.customer_id, c.full_name, c.city, c.country, c.active_status
) AS t
ORDER BY total_rentals DESC, customer_id
LIMIT 10
) AS rpt_top_customers_by_rentals
UNION ALL
SELECT 'rpt_top_customers_by_revenue' AS report_name, count(*) AS row_count FROM (
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, *
FROM (
    SELECT c.customer_id, c.full_name AS customer_name, c.city, c.country, c.active_status,
           CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
    FROM fact_payment_strict p JOIN dim_customer_strict c ON c.customer_key = p.customer_key
    GROUP BY c.customer_id, c.full_name, c.city, c.country, c.active_status
) AS t
ORDER BY total_revenue DESC, customer_id
LIMIT 10
) AS rpt_top_customers_by_revenue
UNION ALL
SELECT 'rpt_monthly_rentals' AS report_name, count(*) AS row_count FROM (
SELECT d.year, d.month_number, d.month_name, count(*) AS total_rentals
FROM fact_rental_strict r JOIN dim_date_dense d ON d.date_key = r.date_key_rental
GROUP BY d.year, d.month_number, d.month_name
) AS rpt_monthly_rentals
UNION ALL
SELECT 'rpt_monthly_revenue' AS report_name, count(*) AS row_count FROM (
SELECT d.year, d.quarter, d.month_number, d.month_name,
       CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
FROM fact_payment_strict p JOIN dim_date_dense d ON d.date_key = p.date_key
GROUP BY d.year, d.quarter, d.month_number, d.month_name
) AS rpt_monthly_revenue
UNION ALL
SELECT 'rpt_staff_performance' AS report_name, count(*) AS row_count FROM (
SELECT st.staff_id, st.full_name AS staff_name, s.city AS store_city, st.active_status,
       COALESCE(r.n, 0) AS total_rentals_processed,
       COALESCE(p.n, 0) AS total_payments_processed,
       CAST(COALESCE(p.amount, 0) AS DECIMAL(22,2)) AS total_revenue_collected
FROM dim_staff_strict st
LEFT JOIN dim_store_strict s ON s.store_id = st.store_id
LEFT JOIN (SELECT staff_key, count(*) AS n FROM fact_rental_strict GROUP BY staff_key) r ON r.staff_key = st.staff_key
LEFT JOIN (SELECT staff_key, count(*) AS n, sum(payment_amount) AS amount FROM fact_payment_strict GROUP BY staff_key) p
       ON p.staff_key = st.staff_key
) AS rpt_staff_performance
UNION ALL
SELECT 'rpt_customer_geography' AS report_name, count(*) AS row_count FROM (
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
) AS rpt_customer_geography
UNION ALL
SELECT 'rpt_duration_by_category' AS report_name, count(*) AS row_count FROM (
SELECT category_name, CAST(sign(days) * ((2 * abs(CAST(days AS BIGINT)) * 100 + CAST(n AS BIGINT)) // (2 * CAST(n AS BIGINT))) AS DOUBLE) / 100.0 AS avg_actual_days, allowed_days, total_rentals
FROM (
    SELECT c.category_key, c.category_name, sum(r.rental_duration_days) AS days, count(*) AS n,
           CAST(max(r.expected_duration_days) AS INTEGER) AS allowed_days, count(*) AS total_rentals
    FROM fact_rental_strict r
    JOIN bridge_film_category b ON b.film_key = r.film_key
    JOIN dim_category c ON c.category_key = b.category_key
    WHERE r.is_returned = 1
    GROUP BY c.category_key, c.category_name
) AS t
) AS rpt_duration_by_category
UNION ALL
SELECT 'rpt_duration_by_category_film' AS report_name, count(*) AS row_count FROM (
SELECT category_name, film_id, title, allowed_duration, CAST(sign(days) * ((2 * abs(CAST(days AS BIGINT)) * 100 + CAST(n AS BIGINT)) // (2 * CAST(n AS BIGINT))) AS DOUBLE) / 100.0 AS avg_actual_duration, total_rentals
FROM (
    SELECT c.category_name, f.film_id, f.title, CAST(f.rental_duration_days AS INTEGER) AS allowed_duration,
           sum(r.rental_duration_days) AS days, count(*) AS n, count(*) AS total_rentals
    FROM fact_rental_strict r
    JOIN bridge_film_category b ON b.film_key = r.film_key
    JOIN dim_category c ON c.category_key = b.category_key
    JOIN dim_film_strict f ON f.film_key = r.film_key
    WHERE r.is_returned = 1
    GROUP BY c.category_key, c.category_name, f.film_id, f.title, f.rental_duration_days
) AS t
) AS rpt_duration_by_category_film
UNION ALL
SELECT 'rpt_late_films' AS report_name, count(*) AS row_count FROM (
SELECT CAST(row_number() OVER (ORDER BY late_return_pct DESC, film_id) AS INTEGER) AS rank, *
FROM (
    SELECT film_id, title, allowed_days, total_rentals, late_returns,
           CAST(sign(late_returns) * ((2 * abs(CAST(late_returns AS BIGINT)) * 10000 + CAST(total_rentals AS BIGINT)) // (2 * CAST(total_rentals AS BIGINT))) AS DOUBLE) / 100.0 AS late_return_pct,
           CAST(sign(overdue) * ((2 * abs(CAST(overdue AS BIGINT)) * 100 + CAST(total_rentals AS BIGINT)) // (2 * CAST(total_rentals AS BIGINT))) AS DOUBLE) / 100.0 AS avg_days_overdue
    FROM (
        SELECT f.film_id, f.title, CAST(f.rental_duration_days AS INTEGER) AS allowed_days,
               count(*) AS total_rentals, CAST(sum(r.is_late_return) AS BIGINT) AS late_returns,
               sum(r.days_overdue) AS overdue
        FROM fact_rental_strict r JOIN dim_film_strict f ON f.film_key = r.film_key
        WHERE r.is_returned = 1
        GROUP BY f.film_id, f.title, f.rental_duration_days
        HAVING sum(r.is_late_return) > 0
    ) AS g
) AS t
ORDER BY late_return_pct DESC, film_id
LIMIT 10
) AS rpt_late_films
UNION ALL
SELECT 'rpt_top_actors' AS report_name, count(*) AS row_count FROM (
SELECT CAST(row_number() OVER (ORDER BY total_rentals_for_their_films DESC, actor_id) AS INTEGER) AS rank, *
FROM (
    SELECT a.actor_id, a.full_name AS actor_name, count(DISTINCT r.film_key) AS films_in_warehouse,
           count(*) AS total_rentals_for_their_films
    FROM fact_rental_strict r
    JOIN bridge_film_actor b ON b.film_key = r.film_key
    JOIN dim_actor_strict a ON a.actor_key = b.actor_key
    GROUP BY a.actor_id, a.full_name
) AS t
ORDER BY total_rentals_for_their_films DESC, actor_id
LIMIT 10
) AS rpt_top_actors
UNION ALL
SELECT 'rpt_store_scorecard' AS report_name, count(*) AS row_count FROM (
SELECT store_id, city, country, manager_full_name, total_rentals, total_revenue, unique_customers,
       CASE WHEN total_rentals > 0 THEN CAST(sign(CAST(total_revenue * 100 AS BIGINT)) * ((2 * abs(CAST(CAST(total_revenue * 100 AS BIGINT) AS BIGINT)) * 1 + CAST(total_rentals AS BIGINT)) // (2 * CAST(total_rentals AS BIGINT))) AS DOUBLE) / 100.0 END AS avg_revenue_per_rental,
       total_late_returns,
       CASE WHEN total_rentals > 0 THEN CAST(sign(total_late_returns) * ((2 * abs(CAST(total_late_returns AS BIGINT)) * 10000 + CAST(total_rentals AS BIGINT)) // (2 * CAST(total_rentals AS BIGINT))) AS DOUBLE) / 100.0 END AS late_return_pct
FROM (
    SELECT s.store_id, s.city, s.country, s.manager_full_name,
           COALESCE(r.n, 0) AS total_rentals,
           CAST(COALESCE(p.amount, 0) AS DECIMAL(22,2)) AS total_revenue,
           COALESCE(r.customers, 0) AS unique_customers,
           CAST(COALESCE(r.late, 0) AS BIGINT) AS total_late_returns
    FROM dim_store_strict s
    LEFT JOIN (SELECT store_key, count(*) AS n, count(DISTINCT customer_key) AS customers,
                      sum(COALESCE(is_late_return, 0)) AS late
               FROM fact_rental_strict GROUP BY store_key) r ON r.store_key = s.store_key
    LEFT JOIN (SELECT store_key, sum(payment_amount) AS amount FROM fact_payment_strict GROUP BY store_key) p
           ON p.store_key = s.store_key
) AS t
) AS rpt_store_scorecard
UNION ALL
SELECT 'rpt_open_rentals' AS report_name, count(*) AS row_count FROM (
SELECT r.rental_id, f.title, f.replacement_cost, c.full_name AS customer_name, c.email, c.phone, c.city,
       d.full_date AS rental_date, CAST(datediff('day', d.full_date, DATE '2024-01-31') AS INTEGER) AS days_since_rental
FROM fact_rental_strict r
JOIN dim_film_strict f ON f.film_key = r.film_key
JOIN dim_customer_strict c ON c.customer_key = r.customer_key
JOIN dim_date_dense d ON d.date_key = r.date_key_rental
WHERE r.is_returned = 0
) AS rpt_open_rentals
UNION ALL
SELECT 'rpt_open_rental_exposure' AS report_name, count(*) AS row_count FROM (
SELECT CAST(COALESCE(sum(f.replacement_cost), 0) AS DECIMAL(22,2)) AS total_replacement_value,
       count(*) AS unreturned_count
FROM fact_rental_strict r JOIN dim_film_strict f ON f.film_key = r.film_key
WHERE r.is_returned = 0
) AS rpt_open_rental_exposure
