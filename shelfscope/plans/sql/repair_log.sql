-- The changes that mend every broken reference.
WITH remaining AS (
    SELECT * FROM fact_price_history SEMI JOIN dim_product USING (product_id)
),
products AS (
    SELECT product_id, brand_id, category_id, count(price_obs_id) AS facts
    FROM dim_product LEFT JOIN remaining USING (product_id)
    GROUP BY ALL
)
SELECT 'fact_quarantined' AS action, price_obs_id::VARCHAR AS row_key, 1::BIGINT AS facts
FROM fact_price_history ANTI JOIN dim_product USING (product_id)
UNION ALL
SELECT 'date_added', date_id::VARCHAR, count(*)
FROM remaining ANTI JOIN dim_date USING (date_id)
GROUP BY date_id
UNION ALL
SELECT 'brand_reset', product_id::VARCHAR, facts FROM products ANTI JOIN dim_brand USING (brand_id)
UNION ALL
SELECT 'category_reset', product_id::VARCHAR, facts
FROM products ANTI JOIN dim_category USING (category_id)
