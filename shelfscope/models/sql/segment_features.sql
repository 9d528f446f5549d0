-- The three features by which products are segmented.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT sku,
    100 * stddev_samp(price) / avg(price) AS volatility_pct,
    avg(100 * on_sale::INT) AS pct_on_sale,
    avg(100 * (NOT in_stock)::INT) AS stockout_rate_pct
FROM facts
GROUP BY sku
HAVING count(*) > 1 AND avg(price) > 0
