-- The five subcategories most often on sale.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
),
promotions AS (
    SELECT category, subcategory,
        round_even(1000 * count_if(on_sale) / count(*), 0) / 10 AS pct_on_sale
    FROM facts
    GROUP BY ALL
)
SELECT * FROM promotions ORDER BY pct_on_sale DESC, category, subcategory LIMIT 5
