-- The 15 largest changes from first to last price.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku, product_name,
    first(price ORDER BY date_id) AS first_price,
    last(price ORDER BY date_id) AS last_price,
    last_price - first_price AS abs_change,
    round((abs_change * 100000)::DOUBLE / nullif(first_price * 100, 0)::DOUBLE) / 10 AS pct_change
FROM facts
GROUP BY sku, product_name
ORDER BY abs(abs_change) DESC, sku
LIMIT 15
