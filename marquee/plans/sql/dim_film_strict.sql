-- needs: dim_film_strict
SELECT * FROM dim_film_strict
