-- The stored facts and those that the feed adds row by row, without their keys.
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
SELECT * FROM merged
