SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(column_count AS INTEGER) AS column_count FROM (
SELECT 'rental' AS table_name, (SELECT count(*) FROM rental) AS row_count, (SELECT count(*) FROM (DESCRIBE rental)) AS column_count
UNION ALL
SELECT 'payment' AS table_name, (SELECT count(*) FROM payment) AS row_count, (SELECT count(*) FROM (DESCRIBE payment)) AS column_count
UNION ALL
SELECT 'inventory' AS table_name, (SELECT count(*) FROM inventory) AS row_count, (SELECT count(*) FROM (DESCRIBE inventory)) AS column_count
UNION ALL
SELECT 'renter' AS table_name, (SELECT count(*) FROM renter) AS row_count, (SELECT count(*) FROM (DESCRIBE renter)) AS column_count
UNION ALL
SELECT 'city' AS table_name, (SELECT count(*) FROM city) AS row_count, (SELECT count(*) FROM (DESCRIBE city)) AS column_count
UNION ALL
SELECT 'film' AS table_name, (SELECT count(*) FROM film) AS row_count, (SELECT count(*) FROM (DESCRIBE film)) AS column_count
UNION ALL
SELECT 'category' AS table_name, (SELECT count(*) FROM category) AS row_count, (SELECT count(*) FROM (DESCRIBE category)) AS column_count
UNION ALL
SELECT 'film_category' AS table_name, (SELECT count(*) FROM film_category) AS row_count, (SELECT count(*) FROM (DESCRIBE film_category)) AS column_count
UNION ALL
SELECT 'actor' AS table_name, (SELECT count(*) FROM actor) AS row_count, (SELECT count(*) FROM (DESCRIBE actor)) AS column_count
UNION ALL
SELECT 'film_actor' AS table_name, (SELECT count(*) FROM film_actor) AS row_count, (SELECT count(*) FROM (DESCRIBE film_actor)) AS column_count
UNION ALL
SELECT 'store' AS table_name, (SELECT count(*) FROM store) AS row_count, (SELECT count(*) FROM (DESCRIBE store)) AS column_count
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS row_count, (SELECT count(*) FROM (DESCRIBE staff)) AS column_count
) AS per_table
UNION ALL
SELECT 'TOTAL', CAST((
(SELECT count(*) FROM rental)
 + 
(SELECT count(*) FROM payment)
 + 
(SELECT count(*) FROM inventory)
 + 
(SELECT count(*) FROM renter)
 + 
(SELECT count(*) FROM city)
 + 
(SELECT count(*) FROM film)
 + 
(SELECT count(*) FROM category)
 + 
(SELECT count(*) FROM film_category)
 + 
(SELECT count(*) FROM actor)
 + 
(SELECT count(*) FROM film_actor)
 + 
(SELECT count(*) FROM store)
 + 
(SELECT count(*) FROM staff)
) AS BIGINT), NULL
