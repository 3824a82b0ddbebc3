-- needs: dim_date_observed
SELECT * FROM dim_date_observed
