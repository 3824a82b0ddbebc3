-- needs: dim_store_lenient
SELECT * FROM dim_store_lenient
