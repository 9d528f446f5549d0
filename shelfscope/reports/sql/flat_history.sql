-- Every fact with its product, brand and category.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
)
SELECT date_id, price, in_stock, on_sale, sku, product_name, list_price, brand_name, category,
    subcategory
FROM facts
