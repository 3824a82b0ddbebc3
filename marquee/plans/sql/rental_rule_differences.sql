-- needs: fact_rental_strict, fact_rental_lenient
SELECT COALESCE(s.rental_id, l.rental_id) AS rental_id,
       s.rental_id IS NOT NULL AS in_strict, l.rental_id IS NOT NULL AS in_lenient,
       s.rental_duration_days AS strict_duration, l.rental_duration_days AS lenient_duration,
       s.is_late_return AS strict_late, l.is_late_return AS lenient_late
FROM fact_rental_strict s FULL OUTER JOIN fact_rental_lenient l ON s.rental_id = l.rental_id
WHERE s.rental_id IS NULL OR l.rental_id IS NULL
   OR s.rental_duration_days IS DISTINCT FROM l.rental_duration_days
   OR s.days_overdue IS DISTINCT FROM l.days_overdue
   OR s.is_late_return IS DISTINCT FROM l.is_late_return
