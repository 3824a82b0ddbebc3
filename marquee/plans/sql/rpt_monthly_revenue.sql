-- needs: fact_payment_strict, dim_date_dense
SELECT d.year, d.quarter, d.month_number, d.month_name,
       CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
FROM fact_payment_strict p JOIN dim_date_dense d ON d.date_key = p.date_key
GROUP BY d.year, d.quarter, d.month_number, d.month_name
