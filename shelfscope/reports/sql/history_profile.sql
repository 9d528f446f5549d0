-- The number of usable facts, products and days.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
)
SELECT count(*) AS observations, count(DISTINCT sku) AS products, count(DISTINCT date_id) AS days
FROM facts
