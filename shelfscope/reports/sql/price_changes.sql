-- The facts whose price differs from the previous one.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku, date_id,
    lag(date_id) OVER history AS previous_date,
    lag(price) OVER history AS old_price,
    price AS new_price,
    ((price - old_price) * 10000)::DOUBLE / nullif(old_price * 100, 0)::DOUBLE AS pct_change,
    on_sale
FROM facts
WINDOW history AS (PARTITION BY product_id ORDER BY date_id)
QUALIFY old_price <> price
