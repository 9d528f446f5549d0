-- The facts that one batch load of the feed adds.
WITH known AS (
    SELECT * FROM observations JOIN dim_product USING (sku)
),
refused AS (
    SELECT DISTINCT run_id FROM known WHERE price IS NULL
),
added AS (
    SELECT * REPLACE (coalesce(in_stock, false) AS in_stock, coalesce(on_sale, false) AS on_sale)
    FROM known
    ANTI JOIN refused USING (run_id)
    ANTI JOIN fact_price_history USING (product_id, date_id)
    QUALIFY row_number() OVER (PARTITION BY sku, date_id ORDER BY run_id, seq) = 1
)
SELECT product_id, date_id, price, in_stock, on_sale FROM added
