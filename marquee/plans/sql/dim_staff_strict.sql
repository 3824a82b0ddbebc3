-- needs: dim_staff_strict
SELECT * FROM dim_staff_strict
