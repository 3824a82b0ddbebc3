-- needs: dim_film_lenient
SELECT * FROM dim_film_lenient
