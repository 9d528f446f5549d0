-- Percent of facts out of stock per brand, halves to even.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
),
stockouts AS (
    SELECT brand_name,
        round_even(1000 * count_if(NOT in_stock) / count(*), 0) / 10 AS stockout_rate_pct
    FROM facts
    GROUP BY ALL
)
SELECT * FROM stockouts ORDER BY stockout_rate_pct DESC, brand_name
