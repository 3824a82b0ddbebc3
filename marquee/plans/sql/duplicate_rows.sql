SELECT 'rental' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM rental)) d, (SELECT count(*) AS n FROM rental) a
UNION ALL
SELECT 'payment' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM payment)) d, (SELECT count(*) AS n FROM payment) a
UNION ALL
SELECT 'inventory' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM inventory)) d, (SELECT count(*) AS n FROM inventory) a
UNION ALL
SELECT 'renter' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM renter)) d, (SELECT count(*) AS n FROM renter) a
UNION ALL
SELECT 'city' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM city)) d, (SELECT count(*) AS n FROM city) a
UNION ALL
SELECT 'film' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM film)) d, (SELECT count(*) AS n FROM film) a
UNION ALL
SELECT 'category' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM category)) d, (SELECT count(*) AS n FROM category) a
UNION ALL
SELECT 'film_category' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM film_category)) d, (SELECT count(*) AS n FROM film_category) a
UNION ALL
SELECT 'actor' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM actor)) d, (SELECT count(*) AS n FROM actor) a
UNION ALL
SELECT 'film_actor' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM film_actor)) d, (SELECT count(*) AS n FROM film_actor) a
UNION ALL
SELECT 'store' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM store)) d, (SELECT count(*) AS n FROM store) a
UNION ALL
SELECT 'staff' AS table_name, d.n AS distinct_rows, a.n - d.n AS duplicate_rows
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM staff)) d, (SELECT count(*) AS n FROM staff) a
