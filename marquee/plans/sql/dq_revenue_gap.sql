-- needs: distinct_payments, fact_payment_strict
SELECT 'DQ-12' AS rule_id, 'Payment total reconciliation' AS check_name,
       CAST(o.t AS DECIMAL(22,2)) AS oltp_total, CAST(d.t AS DECIMAL(22,2)) AS dw_total,
       CAST(o.t - d.t AS DECIMAL(23,2)) AS difference
FROM (SELECT sum(amount) AS t FROM distinct_payments) o,
     (SELECT sum(payment_amount) AS t FROM fact_payment_strict) d
