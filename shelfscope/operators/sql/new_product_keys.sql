-- The SKUs that need a key.
SELECT sku FROM catalog_rows
EXCEPT
SELECT sku FROM dim_product
