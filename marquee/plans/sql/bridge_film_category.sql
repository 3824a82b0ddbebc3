-- needs: bridge_film_category
SELECT * FROM bridge_film_category
