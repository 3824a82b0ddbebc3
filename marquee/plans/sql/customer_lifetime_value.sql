-- needs: fact_rental_strict, fact_payment_strict, dim_date_dense, dim_customer_strict
SELECT c.customer_id, c.full_name AS customer_name, d1.full_date AS first_rental_date, d2.full_date AS last_rental_date,
       r.n AS total_rentals,
       CAST(COALESCE(p.revenue, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COALESCE(p.refunds, 0) AS DECIMAL(22,2)) AS refunds,
       CASE WHEN r.n > 1 THEN CAST(((2 * datediff('day', d1.full_date, d2.full_date) * 100 + (r.n - 1)) // (2 * (r.n - 1))) AS DOUBLE) / 100.0 END
           AS avg_days_between_rentals
FROM (SELECT customer_key, count(*) AS n, min(date_key_rental) AS k1, max(date_key_rental) AS k2
      FROM fact_rental_strict GROUP BY customer_key) r
LEFT JOIN (SELECT customer_key, sum(payment_amount) AS revenue,
                  sum(CASE WHEN payment_amount < 0 THEN payment_amount END) AS refunds
           FROM fact_payment_strict GROUP BY customer_key) p ON p.customer_key = r.customer_key
JOIN dim_date_dense d1 ON d1.date_key = r.k1
JOIN dim_date_dense d2 ON d2.date_key = r.k2
JOIN dim_customer_strict c ON c.customer_key = r.customer_key
