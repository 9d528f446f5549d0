-- Scorecards at every level of the product hierarchy.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
)
SELECT
    CASE
        WHEN category IS NULL THEN 'total'
        WHEN subcategory IS NULL THEN 'category'
        WHEN sku IS NULL THEN 'subcategory'
        ELSE 'sku'
    END AS level,
    category, subcategory, sku,
    count(DISTINCT sku) AS n_products,
    count(*) AS observations,
    avg(price) AS avg_price,
    avg(100 * on_sale::INT) AS pct_on_sale,
    avg(100 * (NOT in_stock)::INT) AS stockout_rate_pct
FROM facts
GROUP BY ROLLUP (category, subcategory, sku)
HAVING count(*) > 0
