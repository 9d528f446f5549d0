-- Stock-out rate and number of facts per brand, halves away from zero.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
    JOIN dim_brand USING (brand_id)
)
SELECT brand_name,
    round(1000 * count_if(NOT in_stock) / count(*)) / 10 AS stockout_rate_pct,
    count(*) AS observations
FROM facts
GROUP BY ALL
ORDER BY stockout_rate_pct DESC, brand_name
