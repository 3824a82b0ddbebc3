-- needs: dim_date_dense, dim_customer_strict, dim_film_strict, dim_category, dim_actor_strict, dim_store_strict, dim_staff_strict, bridge_film_category, bridge_film_actor, fact_rental_strict, fact_payment_strict
SELECT table_name, table_name || ' loaded: ' || CAST(row_count AS VARCHAR) || ' rows' AS status
FROM (
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date_dense) AS row_count
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer_strict)
    UNION ALL SELECT 'dim_film', (SELECT count(*) FROM dim_film_strict)
    UNION ALL SELECT 'dim_category', (SELECT count(*) FROM dim_category)
    UNION ALL SELECT 'dim_actor', (SELECT count(*) FROM dim_actor_strict)
    UNION ALL SELECT 'dim_store', (SELECT count(*) FROM dim_store_strict)
    UNION ALL SELECT 'dim_staff', (SELECT count(*) FROM dim_staff_strict)
    UNION ALL SELECT 'bridge_film_category', (SELECT count(*) FROM bridge_film_category)
    UNION ALL SELECT 'bridge_film_actor', (SELECT count(*) FROM bridge_film_actor)
    UNION ALL SELECT 'fact_rental', (SELECT count(*) FROM fact_rental_strict)
    UNION ALL SELECT 'fact_payment', (SELECT count(*) FROM fact_payment_strict)
) AS counts
