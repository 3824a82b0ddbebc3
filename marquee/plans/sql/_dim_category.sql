dim_category AS (
    SELECT row_number() OVER (ORDER BY category_id) AS category_key,
           category_id,
           trim(name, ' ') AS category_name
    FROM category
)
