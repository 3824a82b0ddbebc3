-- needs: fact_payment_strict, dim_store_strict
SELECT s.store_id, s.city, s.country, s.manager_full_name,
       CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
FROM fact_payment_strict p JOIN dim_store_strict s ON s.store_key = p.store_key
GROUP BY s.store_id, s.city, s.country, s.manager_full_name
