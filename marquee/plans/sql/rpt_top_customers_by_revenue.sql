-- needs: fact_payment_strict, dim_customer_strict
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, *
FROM (
    SELECT c.customer_id, c.full_name AS customer_name, c.city, c.country, c.active_status,
           CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_payments
    FROM fact_payment_strict p JOIN dim_customer_strict c ON c.customer_key = p.customer_key
    GROUP BY c.customer_id, c.full_name, c.city, c.country, c.active_status
) AS t
ORDER BY total_revenue DESC, customer_id
LIMIT 10
