SELECT 'rental' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM rental) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'payment' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM payment) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'inventory' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM inventory) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'renter' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM renter) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'city' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM city) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'film' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'category' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM category) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'film_category' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film_category) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'actor' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM actor) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'film_actor' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film_actor) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'store' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM store) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'staff' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staff) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
