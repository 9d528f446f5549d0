-- The 15 largest price moves per category and week.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
),
moves AS (
    SELECT category, date_trunc('week', date_id)::DATE AS week_start, sku,
        first(price ORDER BY date_id) AS first_price,
        last(price ORDER BY date_id) AS last_price
    FROM facts
    GROUP BY ALL
)
SELECT category, week_start,
    (row_number() OVER (
        PARTITION BY category, week_start ORDER BY abs(last_price - first_price) DESC, sku
    ))::INT AS mover_rank,
    sku, first_price, last_price, last_price - first_price AS abs_change
FROM moves
WHERE first_price <> last_price
QUALIFY mover_rank <= 15
