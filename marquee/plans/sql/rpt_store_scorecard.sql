-- needs: fact_rental_strict, fact_payment_strict, dim_store_strict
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
