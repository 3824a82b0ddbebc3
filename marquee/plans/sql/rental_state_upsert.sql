-- needs: current_rentals
SELECT * FROM current_rentals
