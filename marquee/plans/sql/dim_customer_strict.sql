-- needs: dim_customer_strict
SELECT * FROM dim_customer_strict
