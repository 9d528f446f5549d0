-- The rows of the volatility CSV.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_category USING (category_id)
),
volatility AS (
    SELECT sku, product_name,
        sum(price * 100)::DOUBLE / (100 * count(*)) AS mean,
        stddev_samp((price * 100)::DOUBLE) * (min(price) < max(price))::INT / 100 AS std,
        min(price)::DOUBLE AS min,
        max(price)::DOUBLE AS max,
        round_even(round(1000 * std / nullif(mean, 0), 8), 0) / 10 + 0 AS volatility_pct
    FROM facts
    GROUP BY sku, product_name
)
SELECT * FROM volatility
