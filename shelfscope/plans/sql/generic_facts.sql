-- The facts that the generic provider's responses add.
WITH api_bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM generic_responses
    WHERE status < 400 AND json_type(document) = 'OBJECT'
),
api AS (
    SELECT seq, run_id, sku, date_id, fetched_at,
        (document ->> '$.price')::DECIMAL(10, 2) AS price,
        coalesce((document ->> '$.availability') = 'InStock', false) AS in_stock,
        coalesce((document ->> '$.onSale')::BOOLEAN, false) AS on_sale
    FROM api_bodies
),
known AS (
    SELECT * FROM api JOIN dim_product USING (sku)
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
SELECT sku, date_id, price, in_stock, on_sale FROM added
