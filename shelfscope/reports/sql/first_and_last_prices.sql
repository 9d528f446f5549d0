-- Every fact beside its product's earliest and latest price.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku, date_id, product_name, price,
    arg_min(price, date_id) OVER (PARTITION BY sku) AS first_price,
    arg_max(price, date_id) OVER (PARTITION BY sku) AS last_price
FROM facts
