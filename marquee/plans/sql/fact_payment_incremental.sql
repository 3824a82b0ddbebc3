-- needs: fact_payment_strict
SELECT * FROM fact_payment_strict
