-- Price statistics computed afresh from the stored and the new facts.
WITH firsts AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM observations
    JOIN dim_product USING (sku)
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY seq) = 1
),
merged AS (
    SELECT product_id, date_id, price, in_stock, on_sale, false AS is_new FROM fact_price_history
    UNION ALL
    SELECT product_id, date_id, price, in_stock, on_sale, true
    FROM firsts
    ANTI JOIN fact_price_history USING (product_id, date_id)
)
SELECT sku, count(*) AS observations, avg(price) AS mean, stddev_samp(price) AS std,
    min(price)::DOUBLE AS min, max(price)::DOUBLE AS max,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged
JOIN dim_product USING (product_id)
GROUP BY sku
