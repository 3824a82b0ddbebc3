-- needs: fact_payment_lenient
SELECT * FROM fact_payment_lenient
