-- needs: dim_date_dense, fact_rental_strict, fact_payment_strict
SELECT d.first_date, d.last_date, d.calendar_days, r.returned_rentals, r.open_rentals, r.late_returns,
       p.total_revenue
FROM (SELECT min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS calendar_days
      FROM dim_date_dense WHERE date_key <> -1) d,
     (SELECT count(*) FILTER (WHERE is_returned = 1) AS returned_rentals,
             count(*) FILTER (WHERE is_returned = 0) AS open_rentals,
             count(*) FILTER (WHERE is_late_return = 1) AS late_returns
      FROM fact_rental_strict) r,
     (SELECT CAST(COALESCE(sum(payment_amount), 0) AS DECIMAL(22,2)) AS total_revenue FROM fact_payment_strict) p
