SELECT 'rental' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM rental) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM rental)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM rental) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 7) // (2 * a.n * 7) END AS bp) r
UNION ALL
SELECT 'payment' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM payment) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM payment)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM payment) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 7) // (2 * a.n * 7) END AS bp) r
UNION ALL
SELECT 'inventory' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM inventory) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM inventory)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM inventory) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 4) // (2 * a.n * 4) END AS bp) r
UNION ALL
SELECT 'renter' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM renter) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM renter)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM renter) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 14) // (2 * a.n * 14) END AS bp) r
UNION ALL
SELECT 'city' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM city) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM city)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM city) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 5) // (2 * a.n * 5) END AS bp) r
UNION ALL
SELECT 'film' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM film) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM film)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 15) // (2 * a.n * 15) END AS bp) r
UNION ALL
SELECT 'category' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM category) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM category)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM category) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 3) // (2 * a.n * 3) END AS bp) r
UNION ALL
SELECT 'film_category' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM film_category) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM film_category)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film_category) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 3) // (2 * a.n * 3) END AS bp) r
UNION ALL
SELECT 'actor' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM actor) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM actor)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM actor) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 4) // (2 * a.n * 4) END AS bp) r
UNION ALL
SELECT 'film_actor' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM film_actor) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM film_actor)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film_actor) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 3) // (2 * a.n * 3) END AS bp) r
UNION ALL
SELECT 'store' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM store) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM store)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM store) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 9) // (2 * a.n * 9) END AS bp) r
UNION ALL
SELECT 'staff' AS table_name, a.n AS rows, a.n - d.n AS duplicates, CAST(z.cells AS BIGINT) AS null_cells,
       printf('%d.%02d%%', bp // 100, bp % 100) AS null_pct, COALESCE(z.cols, '—') AS null_columns
FROM (SELECT count(*) AS n FROM staff) a,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM staff)) d,
     (SELECT sum(null_count) AS cells,
             string_agg(column_name || ' (' || format('{:,}', null_count) || ')', ', ' ORDER BY null_count DESC, column_name)
                 FILTER (WHERE null_count > 0) AS cols
      FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staff) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) z,
     LATERAL (SELECT CASE WHEN a.n = 0 THEN 0 ELSE (2 * CAST(z.cells AS BIGINT) * 10000 + a.n * 8) // (2 * a.n * 8) END AS bp) r
