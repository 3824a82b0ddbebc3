-- needs: dim_category
SELECT * FROM dim_category
