-- needs: fact_rental_lenient
SELECT * FROM fact_rental_lenient
