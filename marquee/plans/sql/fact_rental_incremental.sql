-- needs: fact_rental_strict
SELECT * FROM fact_rental_strict
