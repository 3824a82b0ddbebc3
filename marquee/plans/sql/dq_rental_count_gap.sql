-- needs: current_rentals, fact_rental_strict
SELECT 'DQ-11' AS rule_id, 'Record count check: fact_rental vs source rental' AS check_name,
       o.n AS oltp_count, d.n AS dw_count, o.n - d.n AS difference
FROM (SELECT count(DISTINCT rental_id) AS n FROM current_rentals) o,
     (SELECT count(*) AS n FROM fact_rental_strict) d
