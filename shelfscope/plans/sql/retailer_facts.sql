-- The facts that the retailer's responses add.
WITH retailer_bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM price_responses
    WHERE status < 400 AND json_type(document) = 'OBJECT'
),
retailer AS (
    SELECT seq, run_id, sku, date_id, fetched_at,
        (document ->> '$.products[0].salePrice')::DECIMAL(10, 2) AS price,
        coalesce((document ->> '$.products[0].onlineAvailability')::BOOLEAN, false) AS in_stock,
        coalesce((document ->> '$.products[0].onSale')::BOOLEAN, false) AS on_sale
    FROM retailer_bodies
    WHERE json_array_length(document, '$.products') > 0
),
known AS (
    SELECT * FROM retailer JOIN dim_product USING (sku)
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
