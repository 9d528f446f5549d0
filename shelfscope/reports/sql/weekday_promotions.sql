-- Percent of facts on sale by subcategory and day of the week.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
    JOIN dim_date USING (date_id)
)
SELECT category, subcategory,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Monday') AS monday,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Tuesday') AS tuesday,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Wednesday') AS wednesday,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Thursday') AS thursday,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Friday') AS friday,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Saturday') AS saturday,
    avg(100 * on_sale::INT) FILTER (day_of_week = 'Sunday') AS sunday,
    avg(100 * on_sale::INT) FILTER (is_weekend) AS weekend_pct,
    avg(100 * on_sale::INT) FILTER (NOT is_weekend) AS workday_pct
FROM facts
GROUP BY ALL
