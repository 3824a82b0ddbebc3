-- needs: dim_customer_lenient
SELECT * FROM dim_customer_lenient
