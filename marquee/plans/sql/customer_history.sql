WITH delivered AS (
    SELECT *, row(store_id, first_name, last_name, email, address, address2, district, city_id,
                  postal_code, phone, active, create_date) AS state
    FROM (SELECT DISTINCT * FROM renter)
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY last_update) AS state_before
    FROM delivered
)
SELECT customer_id,
       CAST(row_number() OVER by_time AS INTEGER) AS version,
       last_update AS valid_from,
       lead(last_update) OVER by_time AS valid_to,
       lead(last_update) OVER by_time IS NULL AS is_current,
       store_id, first_name, last_name, email, address, address2, district, city_id,
       postal_code, phone, active, create_date
FROM compared
WHERE state IS DISTINCT FROM state_before
WINDOW by_time AS (PARTITION BY customer_id ORDER BY last_update)
