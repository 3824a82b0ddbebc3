-- needs: dim_store_strict
SELECT * FROM dim_store_strict
