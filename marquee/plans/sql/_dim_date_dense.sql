-- needs: event_dates
dim_date_dense AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
           d AS full_date,
           CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
           dayname(d) AS day_name,
           CAST(day(d) AS INTEGER) AS day_of_month,
           CAST(month(d) AS INTEGER) AS month_number,
           monthname(d) AS month_name,
           CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(year(d) AS INTEGER) AS year,
           CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
    FROM (
        SELECT CAST(g.d AS DATE) AS d
        FROM (SELECT min(d) AS lo, max(d) AS hi FROM event_dates) AS b,
             generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
        WHERE b.lo IS NOT NULL
    ) AS days
    UNION ALL
    SELECT -1, NULL::DATE, NULL::INTEGER, 'Not Yet Returned', NULL::INTEGER, NULL::INTEGER, NULL::VARCHAR,
           NULL::INTEGER, NULL::INTEGER, NULL::INTEGER
)
