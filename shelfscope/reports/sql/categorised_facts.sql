-- The facts with a category, which the approximate reports summarise.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
)
SELECT category, subcategory, product_id, date_id, price, in_stock FROM facts
