-- The observations whose SKU is no product.
SELECT DISTINCT seq, run_id, sku, date_id, price, in_stock, on_sale
FROM observations
WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM dim_product)
