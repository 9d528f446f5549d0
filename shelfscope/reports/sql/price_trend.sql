-- Mean price and sale share per day, halves to even.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
),
trend AS (
    SELECT date_id,
        round_even(sum(price * 100)::DOUBLE / count(*), 0) / 100 AS avg_price,
        round_even(10000 * count_if(on_sale) / count(*), 0) / 100 AS pct_on_sale
    FROM facts
    GROUP BY ALL
)
SELECT * FROM trend ORDER BY date_id
