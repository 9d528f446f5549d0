-- The first catalog row of each SKU that is not stored.
WITH new_products AS (
    SELECT *
    FROM catalog_rows
    ANTI JOIN dim_product USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY seq) = 1
)
SELECT sku, product_name, category, list_price FROM new_products
