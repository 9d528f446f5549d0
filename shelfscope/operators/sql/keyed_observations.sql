-- The observations of known SKUs with their product keys.
SELECT seq, run_id, sku, date_id, price, in_stock, on_sale, product_id
FROM observations
JOIN dim_product USING (sku)
