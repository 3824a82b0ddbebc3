-- needs: current_customers
SELECT * FROM current_customers
