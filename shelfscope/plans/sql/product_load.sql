-- The new products, without their keys.
WITH new_products AS (
    SELECT *
    FROM catalog_rows
    ANTI JOIN dim_product USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
)
SELECT sku, product_name, list_price, first_seen, true AS is_active FROM new_products
