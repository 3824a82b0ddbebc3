SELECT 'rental' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM rental) AS row_count
FROM (VALUES ('rental_id', 1, 'bigint'), ('rental_date', 2, 'timestamp_ntz'), ('inventory_id', 3, 'bigint'), ('customer_id', 4, 'bigint'), ('return_date', 5, 'timestamp_ntz'), ('staff_id', 6, 'bigint'), ('last_update', 7, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM rental) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'payment' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM payment) AS row_count
FROM (VALUES ('payment_id', 1, 'bigint'), ('customer_id', 2, 'bigint'), ('staff_id', 3, 'bigint'), ('rental_id', 4, 'bigint'), ('amount', 5, 'decimal(5,2)'), ('payment_date', 6, 'timestamp_ntz'), ('last_update', 7, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM payment) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'inventory' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM inventory) AS row_count
FROM (VALUES ('inventory_id', 1, 'bigint'), ('film_id', 2, 'bigint'), ('store_id', 3, 'bigint'), ('last_update', 4, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM inventory) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'renter' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM renter) AS row_count
FROM (VALUES ('customer_id', 1, 'bigint'), ('store_id', 2, 'bigint'), ('first_name', 3, 'string'), ('last_name', 4, 'string'), ('email', 5, 'string'), ('address', 6, 'string'), ('address2', 7, 'string'), ('district', 8, 'string'), ('city_id', 9, 'bigint'), ('postal_code', 10, 'string'), ('phone', 11, 'string'), ('active', 12, 'int'), ('create_date', 13, 'timestamp_ntz'), ('last_update', 14, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM renter) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'city' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM city) AS row_count
FROM (VALUES ('city_id', 1, 'bigint'), ('city', 2, 'string'), ('country_id', 3, 'bigint'), ('country', 4, 'string'), ('last_update', 5, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM city) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'film' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM film) AS row_count
FROM (VALUES ('film_id', 1, 'bigint'), ('title', 2, 'string'), ('description', 3, 'string'), ('release_year', 4, 'int'), ('language_id', 5, 'bigint'), ('language', 6, 'string'), ('original_language_id', 7, 'bigint'), ('original_language', 8, 'string'), ('rental_duration', 9, 'int'), ('rental_rate', 10, 'decimal(4,2)'), ('length', 11, 'int'), ('replacement_cost', 12, 'decimal(5,2)'), ('rating', 13, 'string'), ('special_features', 14, 'string'), ('last_update', 15, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM film) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'category' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM category) AS row_count
FROM (VALUES ('category_id', 1, 'bigint'), ('name', 2, 'string'), ('last_update', 3, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM category) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'film_category' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM film_category) AS row_count
FROM (VALUES ('film_id', 1, 'bigint'), ('category_id', 2, 'bigint'), ('last_update', 3, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM film_category) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'actor' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM actor) AS row_count
FROM (VALUES ('actor_id', 1, 'bigint'), ('first_name', 2, 'string'), ('last_name', 3, 'string'), ('last_update', 4, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM actor) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'film_actor' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM film_actor) AS row_count
FROM (VALUES ('film_id', 1, 'bigint'), ('actor_id', 2, 'bigint'), ('last_update', 3, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM film_actor) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'store' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM store) AS row_count
FROM (VALUES ('store_id', 1, 'bigint'), ('manager_staff_id', 2, 'bigint'), ('address', 3, 'string'), ('address2', 4, 'string'), ('district', 5, 'string'), ('city_id', 6, 'bigint'), ('postal_code', 7, 'string'), ('phone', 8, 'string'), ('last_update', 9, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM store) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
UNION ALL
SELECT 'staff' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, (SELECT count(*) FROM staff) AS row_count
FROM (VALUES ('staff_id', 1, 'bigint'), ('first_name', 2, 'string'), ('last_name', 3, 'string'), ('email', 4, 'string'), ('store_id', 5, 'bigint'), ('active', 6, 'int'), ('username', 7, 'string'), ('last_update', 8, 'timestamp_ntz')) AS c(column_name, position, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM staff) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) v
  ON v.column_name = c.column_name
