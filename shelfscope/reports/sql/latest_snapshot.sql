-- The facts of the latest date in the whole history.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
)
SELECT sku, product_name, brand_name, category, subcategory, price, in_stock, on_sale, date_id
FROM facts
WHERE date_id >= ALL (SELECT DISTINCT date_id FROM fact_price_history)
ORDER BY category, price DESC, sku
