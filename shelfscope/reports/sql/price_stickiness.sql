-- How often and how far regular prices change per subcategory.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
),
regular AS (
    SELECT * FROM facts WHERE NOT on_sale AND price > 0
)
SELECT later.category, later.subcategory,
    count(*) AS comparisons,
    count(*) FILTER (later.price > earlier.price) AS rises,
    count(*) FILTER (later.price < earlier.price) AS cuts,
    sum(later.date_id - earlier.date_id) / nullif(rises + cuts, 0) AS days_per_change,
    avg(100 * nullif(abs(later.price - earlier.price), 0) / earlier.price) AS avg_change_pct
FROM regular AS later
ASOF JOIN regular AS earlier
    ON earlier.product_id = later.product_id AND earlier.date_id < later.date_id
GROUP BY later.category, later.subcategory
