-- The stored and the new products, without their keys.
WITH new_products AS (
    SELECT *
    FROM catalog_rows
    ANTI JOIN dim_product USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
)
SELECT sku, product_name, brand_name, category, subcategory, list_price, first_seen, is_active,
    false AS is_new
FROM dim_product
LEFT JOIN dim_brand USING (brand_id)
LEFT JOIN dim_category USING (category_id)
UNION ALL
SELECT sku, product_name, brand, category, subcategory, list_price, first_seen, true, true
FROM new_products
