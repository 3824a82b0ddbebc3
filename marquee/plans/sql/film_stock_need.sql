-- needs: current_rentals
-- Day by day: every day on which a copy is out is a row of its own.
WITH out_days AS (
    SELECT DISTINCT i.store_id, i.film_id, i.inventory_id, CAST(unnest(generate_series(
        CAST(r.rental_date AS DATE), least(coalesce(CAST(r.return_date AS DATE) - 1, DATE '2024-01-31'), DATE '2024-01-31'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM current_rentals r JOIN inventory i USING (inventory_id)
    WHERE r.rental_date IS NOT NULL AND (r.return_date IS NULL OR r.return_date >= r.rental_date)
), levels AS (
    SELECT store_id, film_id, day, count(*) AS copies_out FROM out_days GROUP BY store_id, film_id, day
), stock AS (
    SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY store_id, film_id
), runs AS (
    SELECT store_id, film_id, count(*) AS days FROM (
        SELECT store_id, film_id, day - CAST(row_number() OVER (PARTITION BY store_id, film_id ORDER BY day) AS INTEGER) AS run
        FROM levels JOIN stock USING (store_id, film_id) WHERE copies_out = copies
    ) GROUP BY store_id, film_id, run
), peaks AS (
    SELECT store_id, film_id, max(copies_out) AS most_out FROM levels GROUP BY store_id, film_id
)
SELECT s.store_id, s.film_id, s.copies, coalesce(p.most_out, 0) AS most_out,
       (SELECT min(l.day) FROM levels l WHERE l.store_id = s.store_id AND l.film_id = s.film_id AND l.copies_out = p.most_out) AS peak_day,
       CAST(coalesce((SELECT sum(r.days) FROM runs r WHERE r.store_id = s.store_id AND r.film_id = s.film_id), 0) AS BIGINT) AS stockout_days,
       coalesce((SELECT max(r.days) FROM runs r WHERE r.store_id = s.store_id AND r.film_id = s.film_id), 0) AS longest_run
FROM stock s LEFT JOIN peaks p ON p.store_id = s.store_id AND p.film_id = s.film_id
