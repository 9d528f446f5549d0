-- Products, mean price and sale share per subcategory, halves away from zero.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
)
SELECT category, subcategory,
    count(DISTINCT sku) AS n_products,
    round(sum(price * 100)::DOUBLE / count(*)) / 100 AS avg_price,
    round(1000 * count_if(on_sale) / count(*)) / 10 AS pct_observations_on_sale
FROM facts
GROUP BY ALL
ORDER BY pct_observations_on_sale DESC, category, subcategory
