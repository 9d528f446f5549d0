-- A chained geometric index over the products priced on successive days.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
),
priced AS (
    SELECT category, product_id, date_id, price FROM facts WHERE price > 0
),
days AS (
    SELECT category, date_id, lag(date_id) OVER (PARTITION BY category ORDER BY date_id) AS previous
    FROM (SELECT DISTINCT category, date_id FROM priced)
),
links AS (
    SELECT days.category, days.date_id,
        count(earlier.price) AS matched_products,
        coalesce(geomean(priced.price / earlier.price), 1) AS factor
    FROM days
    JOIN priced USING (category, date_id)
    LEFT JOIN priced AS earlier
        ON earlier.product_id = priced.product_id AND earlier.date_id = days.previous
    GROUP BY ALL
)
SELECT category, date_id, matched_products,
    100 * product(factor) OVER (PARTITION BY category ORDER BY date_id) AS price_index
FROM links
