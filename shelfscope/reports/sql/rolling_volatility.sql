-- Price statistics over the 30 days that end on each fact.
WITH facts AS (
    SELECT *
    FROM fact_price_history
    JOIN dim_product USING (product_id)
)
SELECT facts.sku, facts.date_id,
    count(*) AS observations,
    avg(earlier.price) AS mean,
    min(earlier.price) AS min,
    max(earlier.price) AS max,
    100 * stddev_samp(earlier.price) / nullif(mean, 0) AS volatility_pct
FROM facts
JOIN fact_price_history AS earlier
    ON earlier.product_id = facts.product_id
    AND earlier.date_id BETWEEN facts.date_id - 29 AND facts.date_id
GROUP BY facts.sku, facts.date_id
