-- needs: dim_date_dense
SELECT * FROM dim_date_dense
