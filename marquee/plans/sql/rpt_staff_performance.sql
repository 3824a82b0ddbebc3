-- needs: fact_rental_strict, fact_payment_strict, dim_staff_strict, dim_store_strict
SELECT st.staff_id, st.full_name AS staff_name, s.city AS store_city, st.active_status,
       COALESCE(r.n, 0) AS total_rentals_processed,
       COALESCE(p.n, 0) AS total_payments_processed,
       CAST(COALESCE(p.amount, 0) AS DECIMAL(22,2)) AS total_revenue_collected
FROM dim_staff_strict st
LEFT JOIN dim_store_strict s ON s.store_id = st.store_id
LEFT JOIN (SELECT staff_key, count(*) AS n FROM fact_rental_strict GROUP BY staff_key) r ON r.staff_key = st.staff_key
LEFT JOIN (SELECT staff_key, count(*) AS n, sum(payment_amount) AS amount FROM fact_payment_strict GROUP BY staff_key) p
       ON p.staff_key = st.staff_key
