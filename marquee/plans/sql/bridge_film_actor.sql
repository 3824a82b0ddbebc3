-- needs: bridge_film_actor
SELECT * FROM bridge_film_actor
