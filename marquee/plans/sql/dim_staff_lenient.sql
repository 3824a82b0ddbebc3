-- needs: dim_staff_lenient
SELECT * FROM dim_staff_lenient
